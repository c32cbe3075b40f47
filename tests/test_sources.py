"""Tests for file readers and writers. All test data, including malformed input, is synthetic."""

import csv
import gzip
import io
import json
import random
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from starhouse.errors import MissingColumnsError
from starhouse.quality.deliveries import header_report
from starhouse.sources import archive, legacy, versioned
from starhouse.sources.csv_files import CsvInput, write_csv
from starhouse.sources.json_files import write_json
from starhouse.sources.parquet import create_small_df
from starhouse.sources.raw import IngestResult, RawZone
from tests.compare import assert_same_rows, rows_of
from tests.odd_tables import TITLES

RECORD_SCHEMA = "line_id bigint, batch_no int, header_text string, line_text string"


@pytest.fixture
def file(tmp_path):
    """Provide a helper that writes a file under tmp_path and returns its path."""

    def write_file(name, content):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        return str(path)

    return write_file


def collect_in_file_order(df, *columns):
    return rows_of(df.orderBy("row_id").select(*columns))


def read_part_lines(directory):
    part_files = sorted(directory.glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


def test_csv_columns_are_matched_by_exact_header_name_per_file(spark, tmp_path, file):
    file("in put/1.csv", "\N{BYTE ORDER MARK}a,b\r\n1,2\r\n\r\n  \r\n3\r\n")
    file("in put/2.csv.gz", gzip.compress(b'b,A,a,a\n"x\ny",upper,4,second,surplus\n'))
    file("in put/3 [copy].csv", "B\n5\n  \n")
    file("in put/4.csv", "")
    df = CsvInput.at(spark, str(tmp_path / "in put")).read(["a", "b"])
    assert collect_in_file_order(df, "a", "b", "extra") == [
        ("1", "2", []),
        ("3", None, []),
        ("4", "x\ny", [("A", "upper")]),
        (None, None, [("B", "5")]),
    ]


def test_na_strings_are_parsed_as_null_only_when_configured(spark, file):
    source = CsvInput.at(spark, file("in.csv", "a,b\nNA,null\n"))
    assert collect_in_file_order(source.read(["a", "b"]), "a", "b") == [("NA", "null")]
    assert collect_in_file_order(
        source.read(["a", "b"], na_values=["NA"]), "a", "b"
    ) == [(None, "null")]


@pytest.fixture
def splitting(spark):
    """Return a session that splits even small files into many input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_single_multiline_csv_is_read_in_parallel(splitting, file, ending):
    rng, buffer = random.Random(1), io.StringIO()
    fragments = ["a", "é", ",", '"', "\n", "\n\n", "\r\n", '",\n"', "\\", "\0", " "]
    records = [["".join(rng.choices(fragments, k=4)) for _ in "ab"] for _ in range(500)]
    records[99][0], records[200] = "looks,like\nrecords,\n" * 200, ["a", "b"]
    csv.writer(buffer, lineterminator=ending).writerows([["a", "b"], *records])
    content = f'{ending}{buffer.getvalue()}{ending}  {ending}5" nail,last'
    df = CsvInput.at(splitting, file("one.csv", content)).read(["a", "b"])
    assert (
        df.select("row_id.block").distinct().count() > 10
        and df.rdd.getNumPartitions() > 1
    )
    assert collect_in_file_order(df, "a", "b") == [
        *map(tuple, records),
        ('5" nail', "last"),
    ]


@pytest.mark.parametrize("first, repeats", [("x", 1), ("x\ny", 1), ("x\ny", 200)])
def test_keep_empty_distinguishes_missing_from_empty_on_all_read_paths(
    splitting, file, first, repeats
):
    path = file("in.csv", "a,b,c\n" + f'"{first}",\n\n",",""\n,,,\n' * repeats)
    df = CsvInput.at(splitting, path).read(list("abcd"), keep_empty=True)
    expected = [(first, "", None, None), (",", "", None, None), ("", "", "", None)]
    assert collect_in_file_order(df, *"abcd") == expected * repeats


def test_restore_and_header_report_preserve_bom_in_archived_header(spark, tmp_path):
    records_df = create_small_df(
        spark, RECORD_SCHEMA, [(1, 1, "\N{BYTE ORDER MARK}a,b", "1,2")]
    )
    archive.restore_csv(records_df, str(tmp_path))
    assert CsvInput.at(spark, str(tmp_path)).headers == [("\N{BYTE ORDER MARK}a", "b")]
    assert header_report(records_df, ["a", "b"]).first().missing_columns == "a"


def test_file_order_is_preserved_across_partitions(splitting, tmp_path, file):
    file("in/1.csv", "n\n" + "".join(f"{n}\n" for n in range(300)))
    file("in/2.csv", "n\n" + "".join(f"{n}\n" for n in range(300, 2_000)))
    df = CsvInput.at(splitting, str(tmp_path / "in")).read(["n"])
    assert df.rdd.getNumPartitions() > 10
    assert collect_in_file_order(df, "n") == [(str(n),) for n in range(2_000)]


def test_csv_output_is_readable_by_stdlib_parser(spark, tmp_path):
    df = create_small_df(spark, "id int, title string", enumerate(TITLES))
    write_csv(spark.range(3), str(tmp_path / "new" / "out"))
    assert write_csv(df, str(tmp_path / "new" / "out")) == len(TITLES)
    titles = {}
    for part_file in (tmp_path / "new" / "out").glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as handle:
            titles |= {
                record["id"]: record["title"] for record in csv.DictReader(handle)
            }
    assert titles == {str(n): title or "" for n, title in enumerate(TITLES)}


@pytest.mark.parametrize(
    "name", ["notes.txt", "_notes.txt", "._notes", "_notes/draft.txt"]
)
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, file, name):
    file(name, "keep me")
    with pytest.raises(FileExistsError, match=name.partition("/")[0]):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / name).exists()


def test_ingest_does_not_overwrite_another_jobs_table(spark, tmp_path, file):
    spark.range(5).write.parquet(f"{tmp_path}/raw/ratings_raw")
    with pytest.raises(FileExistsError, match="part-0"):
        RawZone(spark, f"{tmp_path}/raw").ingest(
            file("r.csv", "a\n"), file("m.csv", "a\n")
        )
    assert spark.read.parquet(f"{tmp_path}/raw/ratings_raw").count() == 5


@pytest.mark.parametrize("export", [write_csv, write_json])
def test_export_overwrites_previous_export_but_not_another_jobs_table(
    spark, tmp_path, export
):
    spark.range(5).write.csv(f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError, match="part-0"):
        export(spark.range(1), f"{tmp_path}/theirs")
    assert spark.read.csv(f"{tmp_path}/theirs").count() == 5
    for num_partitions in (3, 1):
        export(
            spark.range(num_partitions, numPartitions=num_partitions),
            f"{tmp_path}/ours",
        )
        assert len(list((tmp_path / "ours").glob("part-*"))) == num_partitions


def test_special_characters_round_trip_through_csv_and_json(spark, tmp_path):
    characters = 'a",\\\n\r \t\0#\x85\N{BYTE ORDER MARK}\N{LINE SEPARATOR}'
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(characters, repeat=length)
    ]
    expected = [(text, text) for text in texts]
    df = create_small_df(spark, "first string, last string", expected)
    write_csv(df, f"{tmp_path}/csv")
    csv_df = CsvInput.at(spark, f"{tmp_path}/csv").read(df.columns)
    assert_same_rows(csv_df.select(*df.columns), expected)
    assert_same_rows(write_json(df, f"{tmp_path}/json"), expected)


def test_json_output_includes_null_fields(spark, tmp_path):
    df = create_small_df(spark, "id bigint, title string", [(2**63 - 1, None)])
    write_json(df, str(tmp_path / "out"))
    assert list(map(json.loads, read_part_lines(tmp_path / "out"))) == [
        {"id": 2**63 - 1, "title": None}
    ]


def test_ingest_overwrites_snapshot_and_preserves_extra_columns(spark, tmp_path, file):
    raw_zone = RawZone(spark, str(tmp_path / "raw"))
    movies_path = file("m.csv", "movieId,title,genres\n")
    header = "userId,movieId,rating,timestamp,client\n"
    assert raw_zone.ingest(
        file("a.csv", header + "1,1,1,1,\n" * 3), movies_path
    ) == IngestResult(3, 0)
    assert raw_zone.ingest(
        file("b.csv", header + "2,3,4,5,kiosk\n"), movies_path
    ) == IngestResult(1, 0)
    assert rows_of(raw_zone.ratings().drop("row_id")) == [
        (2, 3, 4.0, 5, [("client", "kiosk")])
    ]
    raw_zone.require_columns()


def test_ingest_writes_nothing_unless_both_files_exist(spark, tmp_path, file):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        RawZone(spark, str(tmp_path / "raw")).ingest(
            file("r.csv", "a\n"), f"{tmp_path}/absent.csv"
        )
    assert not (tmp_path / "raw").exists()


def test_require_columns_reports_case_mismatch_after_ingest(spark, tmp_path, file):
    ratings_path = file("r.csv", "userid,movieId,rating,timestamp\n")
    RawZone(spark, str(tmp_path / "raw")).ingest(
        ratings_path, file("m.csv", "movieId,title,genres\n")
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        RawZone(spark, str(tmp_path / "raw")).require_columns()
    assert exc_info.value.names == ["userId"]


def test_unclosed_quote_in_restored_record_does_not_consume_next_record(
    spark, tmp_path
):
    records = [
        (n, 1, "a,b", text)
        for n, text in enumerate(['1,"open', "2,two\nlines", '3,"ok"'])
    ]
    archive.restore_csv(create_small_df(spark, RECORD_SCHEMA, records), str(tmp_path))
    df = CsvInput.at(spark, str(tmp_path)).read(["a"])
    assert collect_in_file_order(df, "a") == [("1",), ("2",), ("3",)]


def test_vocabulary_preserves_order_and_uses_default_only_if_file_is_missing(
    spark, tmp_path, file
):
    assert legacy.read_vocabulary(spark, file("v", b"B|1\n\njunk\n|7\n \xe9 |0\n")) == [
        "B",
        "é",
    ]
    assert legacy.read_vocabulary(spark, file("empty", "")) == []
    assert len(legacy.read_vocabulary(spark, str(tmp_path / "absent"))) == 19


def test_every_legacy_rating_line_is_written_rejected_or_skipped(spark, tmp_path, file):
    source_path = file("ratings", "1\t2\t3\t4\r\n\n  \n1\t2\n1\t2\t3\t4\t5\n")
    stats = legacy.convert_ratings(
        spark, source_path, f"{tmp_path}/csv", f"{tmp_path}/rejects"
    )
    assert stats == legacy.ConversionStats(written=2, rejected=1, skipped=2)
    assert read_part_lines(tmp_path / "csv") == [
        "userId,movieId,rating,timestamp",
        "1,2,3,4",
        "1,2,,",
    ]
    assert read_part_lines(tmp_path / "rejects") == ["1\t2\t3\t4\t5"]


def test_legacy_genre_flags_are_read_from_trailing_fields(spark, tmp_path, file):
    flags = "|0|1" + "|0" * 16 + "|1.0"
    source_path = file(
        "items", f"1|Usual|||{flags}\n2|Wider|||1|1{flags}\n3|Short||{flags}\n"
    )
    stats = legacy.convert_movies(
        spark, source_path, None, f"{tmp_path}/csv", f"{tmp_path}/rejects"
    )
    assert stats == legacy.ConversionStats(written=2, rejected=1, skipped=0)
    assert read_part_lines(tmp_path / "csv")[1:] == [
        "1,Usual,Action|Western",
        "2,Wider,Action|Western",
    ]


def test_convert_movies_supports_large_vocabulary(spark, tmp_path, file):
    vocabulary_path = file("genres", "".join(f"G{n}|{n}\n" for n in range(1_500)))
    source_path = file(
        "items", "1|Wide|||" + "".join(f"|{int(n % 700 == 99)}" for n in range(1_500))
    )
    legacy.convert_movies(
        spark, source_path, vocabulary_path, f"{tmp_path}/csv", f"{tmp_path}/rejects"
    )
    assert read_part_lines(tmp_path / "csv")[1:] == ["1,Wide,G99|G799|G1499"]


def test_missing_legacy_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        legacy.convert_ratings(
            spark, f"{tmp_path}/none", f"{tmp_path}/csv", f"{tmp_path}/rejects"
        )


def test_versioned_table_supports_self_overwrite_and_survives_failed_write(
    spark, tmp_path
):
    table = versioned.VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    table.replace(table.read().withColumn("id", col("id") + 10))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            table.read().selectExpr("if(id = 11, raise_error('disk full'), id) AS id")
        )
    assert_same_rows(table.read(), [(10,), (11,)])
    assert_same_rows(table.read(before=1), [(0,), (1,)])


def test_writer_prunes_only_its_own_old_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    versioned.VersionedTable(spark, str(tmp_path), "id bigint").create()
    table = versioned.VersionedTable(spark, str(tmp_path), "id bigint")
    for _ in range(3):
        table.replace(spark.range(1))
    assert sorted(int(path.name[1:11]) for path in tmp_path.iterdir()) == [0, 2, 3]
