"""A small dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the deliberately malformed records. It has a hot user and a hot
movie with a third of the facts each, 64-bit and negative IDs, facts whose date and timestamp
disagree, out-of-order batch numbers, and text that breaks naive CSV handling.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_MOVIE_SCHEMA = "movie_id:int64 title:string genres:string"
_RECORD_SCHEMA = "line_id:int64 batch_no:int32 header_text:string line_text:string"
_LINE_SCHEMA = "line_id:int64 line_bytes:binary"
TABLE_SCHEMAS = {
    "fact_rating": "user_id:int64 movie_id:int64 rating:float rating_ts:int64 rating_date:date32",
    "dim_movie": _MOVIE_SCHEMA,
    "dim_user": "user_id:int64",
    "ratings_raw": (
        "row_id:int64 batch_no:int32 user_id:int64 movie_id:int64 rating:double rating_ts:int64"
    ),
    "movies_raw": f"row_id:int64 batch_no:int32 {_MOVIE_SCHEMA}",
    "ratings_csv": _RECORD_SCHEMA,
    "movies_csv": _RECORD_SCHEMA,
    "legacy_ratings": _LINE_SCHEMA,
    "legacy_items": _LINE_SCHEMA,
    "legacy_genres": _LINE_SCHEMA,
}

SECONDS_PER_DAY = 86_400
START_TS = 896_659_200
MAX_ID = 2**63 - 1
USERS = [*range(1, 58), 0, -4, MAX_ID]
MOVIES = [*range(1, 38), 0, -9, MAX_ID - 1]
RATINGS = [
    *[4.0, 4.5, 5.0] * 6,
    0.0,
    0.5,
    1.0,
    2.0,
    3.5,
    4.1,
    1e-5,
    -1.0,
    5.5,
    None,
    math.nan,
]
TITLES = [
    "Harbor (1995)",
    "Harbor (1995)",
    " harbor (1995) ",
    "Harbour (1995)",
    "Harbor (1996)",
    "Harbor (1995)\n",
    "Hárbor (1995)",
    "Ha\N{COMBINING ACUTE ACCENT}rbor (1995)",
    "\N{PERFORMING ARTS}arbor (1995)",
    'Say "Hi", Café',
    '"Quoted"',
    "Back\\slash\\",
    "Two\nlines (0001)",
    "Carriage\rreturn",
    "Both\r\nends",
    "#hash\ttab",
    "(1999) Early",
    "NA",
    "null",
    "aaaaa",
    "aaaaaa",
    "long " * 300,
    "long " * 150 + "l0ng " + "long " * 149,
    "",
    " ",
    None,
    None,
]
GENRES = [
    "Drama",
    "Drama|Comedy",
    "Comedy|Noir|Drama",
    "Noir",
    "Noir|Féerie",
    "Drama||Drama",
    "|drama| Drama|",
    "(no genres listed)",
    "|",
    "",
    None,
]


def utc_day(epoch_seconds: int) -> date:
    """Convert epoch seconds to a UTC date."""
    return date(1970, 1, 1) + timedelta(epoch_seconds // SECONDS_PER_DAY)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet and return the directory. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        fields = (column.split(":") for column in columns.split())
        schema = pa.schema(
            [(field, pa.type_for_alias(dtype)) for field, dtype in fields]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table."""
    rng = random.Random(7)
    facts = _make_facts(rng)
    dim_movie_ids = [*MOVIES[:3], *MOVIES[6:], 500, 501]
    return {
        "fact_rating": facts,
        "dim_movie": [
            (movie, TITLES[n % len(TITLES)], GENRES[n % len(GENRES)])
            for n, movie in enumerate(dim_movie_ids)
        ],
        "dim_user": [(user,) for user in [*USERS[:50], 900]],
        "ratings_raw": _make_raw_ratings(rng, facts),
        "movies_raw": _make_raw_movies(rng),
        "ratings_csv": _with_row_ids(_make_rating_records(rng, facts)),
        "movies_csv": _with_row_ids(_make_movie_records(rng)),
        "legacy_ratings": _encode_lines(_make_legacy_ratings(rng)),
        "legacy_items": _encode_lines(_make_legacy_items(rng)),
        "legacy_genres": _encode_lines(
            ["Noir|2", "", "no pipe", " |9", " Féerie |0", "Drama|1|x"]
        ),
    }


def _make_facts(rng: random.Random) -> list[tuple]:
    ratings = {}
    for _ in range(2_200):
        user = 1 if rng.random() < 1 / 3 else rng.choice(USERS)
        movie = 1 if rng.random() < 1 / 3 else rng.choice(MOVIES)
        rating_ts = (
            START_TS
            + rng.randrange(0, 570, 3) * SECONDS_PER_DAY
            + rng.randrange(-8, 8) * 450
        )
        ratings[user, movie, rating_ts] = rng.choice(RATINGS)
    for movie in range(2, 8):
        for user, delay in ((70, 0), (71, 900), (72, 901), (73, 1_801)):
            ratings[user, movie, START_TS + movie * SECONDS_PER_DAY - 1 + delay] = 3.0
    for user in range(100, 130):
        ratings[user, 9, START_TS + 400 * SECONDS_PER_DAY + user] = 0.5
        ratings[user + 100, 600, START_TS + user * SECONDS_PER_DAY] = 0.0
    for offset in range(12):
        ratings[300 + offset, 700 + offset, START_TS] = ratings[
            300 + offset, 701 + offset, START_TS
        ] = 4.0
    ratings |= {
        (2, 2, 0): 1.0,
        (2, 2, -1): 2.0,
        (2, 3, -1_801): None,
        (400, 800, START_TS): None,
    }

    facts = [
        (*key[:2], rating, key[2], utc_day(key[2])) for key, rating in ratings.items()
    ]
    misdated = [
        (*fact[:4], fact[4] - timedelta(days))
        for fact, days in zip(facts, (1, 45, 400))
    ]
    return misdated + facts[len(misdated) :]


def _make_raw_ratings(rng: random.Random, facts: list[tuple]) -> list[tuple]:
    rows = []
    for index in range(900):
        batch_no = rng.choice([1, 2, 3, 10])
        user = rng.choice([1, 1, 2, 3, 950, 951, MAX_ID])
        movie = rng.choice([1, 1, 4, 5, 500, 700, 701, 960, 961, 962])
        rating_ts = (
            START_TS
            + rng.choice([-2_000, 3, 600, 601]) * SECONDS_PER_DAY
            + rng.randrange(40) * 900
        )
        if index % 3 == 0:
            user, movie, rating_ts = 950, 1, -1
        elif index % 7 == 0:
            user, movie, _, rating_ts, _ = rng.choice(facts[:30])
        key = [user, movie, rating_ts]
        if batch_no == 3 and index % 5 == 0:
            key[rng.randrange(3)] = None
        rows.append(
            (index * 10**15 - 5, batch_no, *key[:2], rng.choice(RATINGS), key[2])
        )
    rows.append((-6, 3, 999, None, 1.0, 5))
    rng.shuffle(rows)
    return rows


def _make_raw_movies(rng: random.Random) -> list[tuple]:
    rows = [
        (-1, 3, None, "No id", None),
        (-2, 10, 961, "Late", "Noir"),
        (-3, 11, 5, None, None),
    ]
    for row_id in range(70):
        batch_no = rng.choice([2, 3, 10, 11])
        movie = rng.choice([1, 1, 1, 2, 3, 4, 960])
        title = rng.choice([TITLES[0], "", None])
        genres = rng.choice([GENRES[0], None])
        rows.append((row_id, batch_no, movie, title, genres))
    rng.shuffle(rows)
    return rows


def _make_rating_records(rng: random.Random, facts: list[tuple]) -> list[tuple]:
    header = "userId,movieId,rating,timestamp"
    reordered_header = 'timestamp,"a,b",rating,,movieId,userId'
    existing_user, existing_movie, _, existing_ts, _ = facts[2]
    records = [
        (1, header, f"{n % 7},{n % 5}.0, {n % 6} ,{START_TS + n * SECONDS_PER_DAY}")
        for n in range(40)
    ]
    records += [
        (1, header, text) for text in ("", "   ", f"{MAX_ID}.9,+2,.5,-1.7,surplus")
    ]
    records += [(1, header, f"{existing_user},{existing_movie},1,{existing_ts}")]
    for _ in range(30):
        user, rating = rng.randrange(4), rng.randrange(6)
        variants = [
            (header, f"{user},1,{rating},7"),
            (reordered_header, f'7,"x\n""y""","{rating}",,1,{user}'),
        ]
        records.append((2, *rng.choice(variants)))
    records += [
        (3, header, f"1,2,{text},{n}")
        for n, text in enumerate(["nan", "4f", '"3,5"', "6"])
    ]
    records += [
        (4, header, text) for text in ("1,2,3", "x,2,3,4", "1,2,3,99999999999999999999")
    ]
    records += [(5, "userid,movieId,rating,timestamp,USERID", "1,2,3,4,5")]
    records += [(6, header, "8,8,4,8"), (7, "userId, movieId", " "), (8, header, ",,,")]
    records += [(12, reordered_header, f"{START_TS},,5,77,{user}") for user in range(3)]
    return records


def _make_movie_records(rng: random.Random) -> list[tuple]:
    def to_csv_row(*fields: object) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    header = "movieId,title,genres"
    titles = [title for title in TITLES if title]
    records = [
        (1, header, to_csv_row(n % 9, t, rng.choice(GENRES)))
        for n, t in enumerate(titles)
    ]
    records += [
        (2, "title,studio,genres,movieId", to_csv_row(t, "s", "Noir", 1))
        for t in titles
    ]
    records += [
        (3, header, text) for text in ("3,,", "4", "  ", '2,Mid"dle,Drama,more')
    ]
    records += [
        (6, header, '8,"",Drama'),
        (9, header, "88,Only movies,"),
        (10, "movieId", "1"),
    ]
    return records


def _make_legacy_ratings(rng: random.Random) -> list[str]:
    ratings = ["1", "3", "4.5", " 5 ", "", "3½", '"4"', "12345678", "0.00001"]
    lines = [
        f"{rng.randrange(9)}\t{rng.randrange(6)}\t{rng.choice(ratings)}\t{n % 4}"
        for n in range(300)
    ]
    return [
        *lines,
        "",
        "  ",
        "\t",
        "1\t2",
        "1\t2\t3\t4\t5",
        "x\t2.9\t3\t4",
        f"{2**63}\t1\t1\t-.5",
    ]


def _make_legacy_items(rng: random.Random) -> list[str]:
    titles = [
        'Café, "Le"',
        " padded ",
        "",
        "Back\\",
        "Next\x85line",
        "Re\rturn",
        "ÿ" * 3_000,
    ]
    lines = []
    for index, title in enumerate(titles * 2):
        flags = [rng.choice(["0", "1", "1.0", " 1", "2", ""]) for _ in range(3)]
        lines.append(
            "|".join([f"{index % 5}", title, *["1"] * (3 + index % 2), *flags])
        )
    return [
        *lines,
        "",
        "7|Too short|||1|1|1",
        "?|No id||||0|0|0",
        " 8.7 |Fraction||||1|1|1",
    ]


def _with_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(index**3 - 9, *row) for index, row in enumerate(rows)][::-1]


def _encode_lines(lines: list[str]) -> list[tuple]:
    return _with_row_ids([(line.encode("latin-1"),) for line in lines])
