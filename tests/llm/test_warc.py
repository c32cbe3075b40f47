"""Tests for WARC format compliance and payload round trips, using synthetic pages."""

import gzip
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from starhouse.llm import warc
from starhouse.llm.warc_format import (
    BLANK_LINE,
    format_record,
    parse_records,
    sha1_base32,
)
from starhouse.sources.parquet import create_small_df
from tests.compare import assert_same_rows, rows_of
from tests.llm.samples import odd_corpus

PAGES = odd_corpus()["pages"]


def pages(spark, rows):
    return create_small_df(spark, "page_id bigint, url string, html string", rows)


def members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(remaining)
        assert decompressor.eof
        remaining = decompressor.unused_data


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "new [archives]"
    warc.write_archives(
        pages(spark, PAGES), str(archive_dir), datetime(2001, 2, 3, tzinfo=timezone.utc)
    )
    return archive_dir


def test_each_gzip_member_is_one_record_and_revisits_reference_their_response(folder):
    records = {}
    for member in (
        member for path in folder.glob("*.warc.gz") for member in members(path)
    ):
        header, _, body = member.partition(BLANK_LINE)
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = body[: int(fields["Content-Length"])]
        assert (version, body) == ("WARC/1.1", block + BLANK_LINE)
        assert fields["WARC-Block-Digest"] == f"sha1:{sha1_base32(block)}"
        assert fields["WARC-Date"] == "2001-02-03T00:00:00Z"
        records[fields["WARC-Record-ID"]] = fields, block.partition(BLANK_LINE)[2]

    assert len(records) == len(PAGES)
    for fields, payload in records.values():
        if fields["WARC-Type"] == "revisit":
            original, _ = records[fields["WARC-Refers-To"]]
            assert (original["WARC-Type"], payload) == ("response", b"")
            assert original["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]
            assert original["WARC-Target-URI"] == fields["WARC-Refers-To-Target-URI"]


def test_payloads_round_trip_and_are_deduplicated(spark, folder):
    records_df = warc.read_archives(spark, str(folder))
    payloads = rows_of(
        records_df.dropna(subset="payload").select("payload_digest", "payload")
    )
    assert len(payloads) == len(dict(payloads))
    captures = rows_of(records_df.select("page_id", "payload_digest"))
    restored = [
        (page_id, dict(payloads)[digest].decode()) for page_id, digest in captures
    ]
    expected = [(page_id, html or "") for page_id, _, html in PAGES]
    assert sorted(restored, key=repr) == sorted(expected, key=repr)


def test_small_payloads_skip_deduplication_and_large_payload_is_preserved(
    spark, tmp_path
):
    rows = [
        (n, "u", html) for n, html in enumerate(["ab", "ab", "abc", "abc", "x" * 2**24])
    ]
    warc.write_archives(pages(spark, rows), f"{tmp_path}/out", min_payload_bytes=3)
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/out"))
    assert_same_rows(
        resolved_df.select("page_id", "payload_bytes", "refers_to"),
        [(0, 2, None), (1, 2, None), (2, 3, None), (3, 3, 2), (4, 2**24, None)],
    )


def test_orphan_revisit_is_kept_unresolved(spark, tmp_path):
    warcinfo = format_record({"WARC-Type": "warcinfo"}, b"software: other")
    orphan = format_record(
        {"WARC-Type": "revisit", "WARC-Payload-Digest": "sha1:GONE"}, b""
    )
    (tmp_path / "foreign.warc.gz").write_bytes(gzip.compress(warcinfo + orphan))
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    assert rows_of(resolved_df.select("payload_digest", "payload_bytes")) == [
        ("GONE", None)
    ]


def make_warc_record(record_type, day, http_headers, payload=b"", digest=None):
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<urn:old:{day}>",
        "WARC-Date": f"2001-01-0{day}T00:00:00Z",
        "WARC-Target-URI": f"http://example.com/{day}",
        "WARC-Payload-Digest": digest,
        "WARC-Refers-To": digest and "<urn:old:0>",
        "Content-Type": (
            "application/http; msgtype=response" if http_headers else "text/dns"
        ),
    }
    return format_record(fields, http_headers + payload)


def test_deduplicating_external_crawls_preserves_dates_and_headers(
    shuffling_spark, tmp_path
):
    http_200 = b"HTTP/1.1 200 OK" + BLANK_LINE
    http_410 = b"HTTP/1.0 410 Gone" + BLANK_LINE
    logo = b"\x89PNG" + BLANK_LINE + b"\xff\0"
    crawls = [
        make_warc_record("response", 3, http_410, logo)
        + make_warc_record("request", 7, http_200),
        make_warc_record("response", 2, http_200, logo)
        + make_warc_record("response", 4, b"", b"192.0.2.1"),
        make_warc_record("revisit", 1, http_200, digest=f"sha1:{sha1_base32(logo)}"),
        make_warc_record("revisit", 5, http_200, digest="sha256:ELSEWHERE") * 2,
    ]
    for index, crawl in enumerate(crawls):
        (tmp_path / f"{index}.warc.gz").write_bytes(gzip.compress(crawl))

    records_df = warc.read_archives(shuffling_spark, str(tmp_path))
    for output_dir in (f"{tmp_path}/once", f"{tmp_path}/twice"):
        warc.deduplicate_archives(records_df, output_dir)
        records_df = warc.read_archives(shuffling_spark, output_dir)
        rows = records_df.orderBy("date").collect()
        assert [
            (r.date[9], r.url[-1], r.record_type, r.http_headers, r.payload)
            for r in rows
        ] == [
            ("1", "1", "revisit", http_200, None),
            ("2", "2", "response", http_200, logo),
            ("3", "3", "revisit", http_410, None),
            ("4", "4", "response", b"", b"192.0.2.1"),
            *[("5", "5", "revisit", http_200, None)] * 2,
        ]
        new_id, old_id = rows[1].record_id, "<urn:old:0>"
        assert [row.refers_to_record for row in rows] == [
            new_id,
            None,
            new_id,
            None,
            old_id,
            old_id,
        ]
        assert len(
            {row.record_id for row in rows if "old" not in row.record_id}
        ) == len(rows)
        assert (rows[3].content_type, rows[4].payload_digest) == (
            "text/dns",
            "sha256:ELSEWHERE",
        )


@pytest.mark.parametrize("size", [1, 3, 1_000])
def test_parses_records_across_chunk_boundaries(size):
    blocks = [b"", b"\r\n", b"\r\n\r\nWARC/1.1\r\n\r\n", b"\xff"]
    data = b"".join(format_record({}, block) for block in blocks)
    records = parse_records(
        data[offset : offset + size] for offset in range(0, len(data), size)
    )
    assert [record.block for record in records] == blocks


@pytest.mark.parametrize("records_after", [0, 1])
def test_truncated_record_raises(records_after):
    record = format_record({"WARC-Type": "resource"}, b"0123456789")
    with pytest.raises(ValueError, match="not 10 bytes long"):
        list(parse_records([record[:-7], record * records_after]))


def test_write_archives_fails_if_output_dir_exists(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages(spark, []), str(folder))
