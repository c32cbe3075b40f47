"""Deduplicated web archives: each payload is stored once, and duplicates become revisit records.

Archives are standard ``.warc.gz`` files with one gzip member per record. They are read and written
through Spark's text source and sink, so they work on any file system Spark supports, are streamed
rather than loaded into memory, and are committed exactly once even if tasks are retried.
"""

from __future__ import annotations

import gzip
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starhouse.concurrency import run_concurrently
from starhouse.llm.warc_format import (
    BLANK_LINE,
    REVISIT_PROFILE,
    WarcRecord,
    format_record,
    parse_records,
    sha1_base32,
)
from starhouse.operators.ranking import top_k_per_group
from starhouse.operators.reshape import union_all
from starhouse.operators.skew import lookup_join
from starhouse.scratch import materialize
from starhouse.sources import files

WARC_SUFFIX = ".warc.gz"
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "content_type": pa.string(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)

_PAGE_ID_HEADER = "Starhouse-Page-ID"
_BATCH_BYTES = 8 << 20
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_PAGE_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_payload_bytes: int = 0,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_payload_bytes`` are deduplicated: the row with the smallest id becomes
    the response and the rest, including duplicate rows, become revisits. Null ids sort last, and
    ties are broken by URL. Null HTML is written as an empty payload and a null URL as
    ``about:blank``. Records get new ids and are dated ``captured_at`` (default: the current time).
    Payloads can be any size, extra columns are ignored, and empty input produces no records.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        lit(date).alias("date"),
        lit(_HTTP_RESPONSE_CONTENT_TYPE).alias("content_type"),
        payload.alias("payload"),
        F.sha1(payload).alias("payload_digest"),
    )
    http_headers = format_string(
        f"{_PAGE_HEADERS}%d{BLANK_LINE.decode()}", length("payload")
    )
    derived_cols = {
        "payload_digest": _hex_to_base32(col("payload_digest")),
        "http_headers": http_headers.cast("binary"),
    }
    _write_captures(captures.withColumns(derived_cols), folder, min_payload_bytes)


def deduplicate_archives(records: DataFrame, folder: str) -> None:
    """Rewrite the responses and revisits from ``read_archives``, storing each payload once.

    For each digest, the response with the smallest ``page_id`` is kept; null ids sort last, and
    ties are broken by earliest date. Other responses and existing revisits are written as revisits
    of it. A revisit whose response is missing from the input keeps its existing reference. Records
    get new ids and keep their URLs, dates and HTTP headers. Other record types are dropped, extra
    columns are ignored, and empty input produces no records.
    """
    captures = _filter_captures(records.select(*RECORD_SCHEMA.names)).drop(
        "record_id", "record_type"
    )
    _write_captures(captures, folder, min_payload_bytes=0)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``.warc.gz`` files in a folder into a DataFrame with ``RECORD_SCHEMA``.

    Revisits have a null ``payload`` and take their digest from the header. For all other records,
    the digest is computed from the payload.
    """
    reader = spark.read.options(
        lineSep=BLANK_LINE.decode(), pathGlobFilter=f"*{WARC_SUFFIX}"
    )
    chunks = reader.text(files.literal(folder))
    chunks = chunks.select("_metadata.file_path", col("value").cast("binary"))
    return chunks.mapInArrow(_parse, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the headers of all responses and revisits, joining each revisit to its original.

    ``payload_bytes`` is the size of the full payload, and ``refers_to`` is the smallest ``page_id``
    among responses with the revisit's digest. Both are null for an unmatched revisit.
    """
    headers = _filter_captures(records).withColumn(
        "size", length("payload").cast("long")
    )
    headers = materialize(headers.drop("payload", "http_headers"), "headers")
    responses = headers.where("record_type = 'response'").withColumnRenamed(
        "size", "payload_bytes"
    )
    originals = responses.groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    revisits = headers.where("record_type = 'revisit'").drop("size")
    return union_all(
        [responses, lookup_join(revisits, originals, ["payload_digest"], "left")]
    )


def _filter_captures(records: DataFrame) -> DataFrame:
    return records.where(col("record_type").isin("response", "revisit"))


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to base32 for WARC headers; ten hex digits map to eight base32 digits."""
    parts = (
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    )
    digits = (string.digits + string.ascii_uppercase)[:32]
    return translate(concat(*parts), digits, f"{string.ascii_uppercase}234567")


def _write_captures(captures: DataFrame, folder: str, min_payload_bytes: int) -> None:
    captures = captures.fillna({"url": "about:blank"})
    is_small = (length("payload") < min_payload_bytes).eqNullSafe(True)
    candidates = captures.where(~is_small)
    # Each task emits one copy per payload, which limits the shuffle for heavily duplicated pages.
    originals = top_k_per_group(
        candidates.dropna(subset="payload"),
        ["payload_digest"],
        _capture_sort_order(),
        1,
    )
    parts = [
        originals.withColumn("name", col("payload_digest")),
        _build_revisits(candidates),
    ]
    if min_payload_bytes > 0:
        uuid_name = concat(lit("small-"), monotonically_increasing_id())
        parts.append(captures.where(is_small).withColumn("name", uuid_name))

    members = union_all(parts).mapInArrow(
        partial(_serialize_batches, namespace=uuid.uuid4()), "member binary"
    )
    members.select(col("member").cast("string")).write.text(
        folder, "none", lineSep="\0"
    )
    _rename_archives(captures.sparkSession, folder)


def _capture_sort_order() -> list[Column | str]:
    """Return the sort keys for captures. The first response per payload is the original."""
    return [isnull("page_id"), "page_id", "date", "url", "http_headers"]


def _build_revisits(captures: DataFrame) -> DataFrame:
    """Return the headers of all non-original captures, each with its original's URL and date."""
    helper_cols = {
        "row": monotonically_increasing_id(),
        "is_response": isnotnull("payload"),
    }
    headers = materialize(captures.withColumns(helper_cols).drop("payload"), "headers")
    priority = when(col("is_response"), struct(*_capture_sort_order(), "row"))
    originals = (
        headers.groupBy("payload_digest")
        .agg(F.min(priority).alias("first"), count("*").alias("captures"))
        .where("captures > 1")
        .select("payload_digest", "first.row", "first.url", "first.date")
        .toDF("payload_digest", "original_row", "original_url", "original_date")
    )
    return (
        lookup_join(headers, originals, ["payload_digest"], "left")
        .where("NOT is_response OR row != original_row")
        .withColumn("name", col("row").cast("string"))
        .drop(*helper_cols, "original_row")
    )


def _serialize_batches(
    batches: Iterator[pa.RecordBatch], namespace: uuid.UUID
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        captures = (capture.as_py() for capture in batch.to_struct_array())
        members = [_to_gzip_member(_record(capture, namespace)) for capture in captures]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _record(capture: dict, namespace: uuid.UUID) -> bytes:
    is_revisit = capture["payload"] is None
    digest = capture["payload_digest"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid5(namespace, capture['name']).urn}>",
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _encode_uri(capture["url"]),
        "WARC-Payload-Digest": (
            f"sha1:{digest}" if digest and ":" not in digest else digest
        ),
        _PAGE_ID_HEADER: capture["page_id"],
        "Content-Type": capture["content_type"],
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = capture.get("refers_to_record")
    if capture["original_url"] is not None:
        fields["WARC-Refers-To"] = f"<{uuid.uuid5(namespace, digest).urn}>"
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(capture["original_url"])
        fields["WARC-Refers-To-Date"] = capture["original_date"]
    return format_record(fields, capture["http_headers"] + (capture["payload"] or b""))


def _encode_uri(url: str) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters in a URL."""
    return quote(url, safe=string.punctuation)


def _to_gzip_member(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the sink restores as its line separator.

    That byte is the most significant byte of the record's uncompressed size. If a very large record
    makes it nonzero, an empty gzip member is appended so the output still ends in zero.
    """
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _rename_archives(spark: SparkSession, folder: str) -> None:
    names = files.list_child_names(spark, folder)
    stems = [
        f"{folder}/{name.removesuffix('.txt')}"
        for name in names
        if name.endswith(".txt")
    ]
    run_concurrently(
        spark,
        *(partial(files.rename, spark, f"{s}.txt", s + WARC_SUFFIX) for s in stems),
    )


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse chunks delimited by blank lines into batches of WARC records.

    Gzip files are not splittable, so each file's chunks arrive in order.
    """
    chunks = (
        (path.as_py(), chunk.as_py())
        for batch in batches
        for path, chunk in zip(*batch.columns)
    )
    for _, file_chunks in groupby(chunks, key=itemgetter(0)):
        yield from _to_record_batches(
            parse_records(chunk + BLANK_LINE for _, chunk in file_chunks)
        )


def _to_record_batches(records: Iterable[WarcRecord]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for record in records:
        rows.append(_record_to_row(record))
        n_bytes += len(record.block) + sum(map(len, record.fields.values()))
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(record: WarcRecord) -> dict:
    get_field = record.fields.get
    payload = None if get_field("warc-type") == "revisit" else record.payload
    header_digest = get_field("warc-payload-digest", "").removeprefix("sha1:") or None
    page_id = get_field(_PAGE_ID_HEADER.lower())
    return {
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "page_id": None if page_id is None else int(page_id),
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "payload_digest": header_digest if payload is None else sha1_base32(payload),
        "refers_to_record": get_field("warc-refers-to"),
        "content_type": get_field("content-type"),
        "http_headers": record.block[: len(record.block) - len(payload or b"")],
        "payload": payload,
    }
