"""Small test corpora covering the edge cases that their schemas allow.

All data is synthetic, including the addresses, numbers, keys and corrupted text.
"""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starhouse.sources.parquet import create_small_df

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "doc row words fingerprint label place found spans items length piece masked score n_words"
    " kept count term _salt dotted.name"
).split()
_EXTRA_COLUMNS = " ".join(f"{name}:string" for name in CONFLICTING_COLUMNS)
TABLE_SCHEMAS = {
    "documents": f"doc_id:int64 text:string lang:string source:string n_chars:int64 {_EXTRA_COLUMNS}",
    "benchmark": "item_id:int64 text:string end:string block:string",
    "labels": "doc_id:int64 quality:int32 label:string text:string",
    "pages": "page_id:int64 url:string html:string digest:string payload:string",
}

_SYLLABLES = "an be co da el fi go hu in jo ka lé mo nu or pa ñi ra su to".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic sentences deterministically from a seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    )


QUESTION = generate_text(-1_001, 30)
SHORT_QUESTION = "Who wrote Émile?"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "One",
    "two  WORDS",
    "a a a a a a",
    "ÀÉ İstanbul ΟΔΟΣ Straße ǅ é ≠ 가 ﬁ ½² ٣ 東京 \N{PERFORMING ARTS}",
    "no\xa0break\x85next line　wide\x1cunit\0nul\x7f\xad﻿᠎",
    "It's we'LL they'Re 'tis don''t !!'s 1234,5",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "same line\nsame line\n\n \n \nsame line\r\nother #*$%&|<>\n",
    "a" * 20_001,
    "1" * 9_000 + ".2.3.4 " + "5 " * 3_000,
    generate_text(-2_002, 30_000),
    generate_text(-3_003, 7) * 40,
    generate_text(-4_004, 60).upper(),
    QUESTION.upper().replace("É", "é").replace("Ñ", "ñ").replace(" ", " -- "),
    f"{generate_text(-5_005, 57)}{SHORT_QUESTION}",
    f"{generate_text(-6_006, 58)}{SHORT_QUESTION}",
    f"who wrote émile? {QUESTION}{QUESTION} who wrote",
    f"Émile {generate_text(-7_007, 40)} Write to jo.ka+x@mail.example.org or call +44 (20) 7946-0000.",
    "a@b.c+d@e.f@g.h x@y @z.w 1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0004 +12 ++123456789.",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 5 and 192.0.2.1@example.com",
    f"{generate_text(-8_008, 50)}Released under the MIT License.",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_small_df(spark, "doc_id bigint, text string", enumerate(texts))


def odd_corpus() -> dict[str, list[tuple]]:
    """Return rows by table, with duplicate and null IDs. A third of documents share one text."""
    duplicate_text = generate_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 20 + 9 * seed) for seed in range(2, 40)),
    ]
    texts += [duplicate_text] * 36 + [
        f"{duplicate_text} {word}" for word in _SYLLABLES[:8]
    ]
    rows = list(enumerate(texts, -3))
    rows += [
        (None, generate_text(50, 40)),
        (None, generate_text(50, 40)),
        (None, duplicate_text),
        (None, None),
    ]
    rows += [
        (2**63 - 1, generate_text(51, 40)),
        (500, generate_text(52, 40)),
        *[(500, generate_text(53, 40))] * 3,
    ]
    html = [
        None,
        "",
        "<p>é</p>",
        "\r\n\r\nWARC/1.1\r\n\r\n\0",
        "\r\n\r",
        "x" * 300_000,
        "\r\n",
    ]
    pages = [
        (40 - n, f"https://example.org/{n}", html[n % 7 if n % 3 else 2])
        for n in range(30)
    ]
    pages += [
        (None, None, html[2]),
        (None, "a\r\nWARC-Type: é", "alone"),
        *[(7, "u", "twin")] * 2,
    ]
    return {
        "documents": [
            (
                doc_id,
                text,
                None,
                f"s{n % 2}",
                len(text) if text else None,
                *CONFLICTING_COLUMNS,
            )
            for n, (doc_id, text) in enumerate(rows)
        ],
        "benchmark": [
            *[(10, QUESTION), (9, QUESTION), (9, SHORT_QUESTION), (3, None), (4, "?!")],
            (None, "two words"),
        ],
        "labels": [(n, int(n > 20)) for n in range(-3, 60)]
        + [(30, 0), (31, None), (None, 1)],
        "pages": pages,
    }


def write_corpus(corpus_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a corpus as Parquet files. Omitted tables are empty, and omitted fields are null."""
    for name, columns in TABLE_SCHEMAS.items():
        fields = (column.split(":") for column in columns.split())
        schema = pa.schema(
            [(field, pa.type_for_alias(dtype)) for field, dtype in fields]
        )
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)
