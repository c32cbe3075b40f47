"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_PATTERN = re.compile(rb"\s*(\S.*?)\r\n\r\n", re.DOTALL)


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def sha1_base32(content: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of the content, as used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode("ascii")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[WarcRecord]:
    """Parse records from file chunks of any size, raising ``ValueError`` on malformed input."""
    buffer, fields = bytearray(), None
    for chunk in chunks:
        buffer += chunk
        while fields or (header := _HEADER_PATTERN.match(buffer)):
            if not fields:
                fields = _parse_header(header[1])
                del buffer[: header.end()]
            length = int(fields["content-length"])
            if len(buffer) < length + len(BLANK_LINE):
                break
            if not buffer.startswith(BLANK_LINE, length):
                raise _length_mismatch_error(fields)
            yield WarcRecord(fields, bytes(buffer[:length]))
            del buffer[: length + len(BLANK_LINE)]
            fields = None
    if fields or buffer.strip():
        raise _length_mismatch_error(fields or _parse_header(buffer.strip()))


def _length_mismatch_error(fields: dict[str, str]) -> ValueError:
    record_id = fields.get("warc-record-id")
    length = fields["content-length"]
    return ValueError(f"record {record_id} is not {length} bytes long")


def _parse_header(header: bytes) -> dict[str, str]:
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    if not version.startswith("WARC/") or "content-length" not in fields:
        raise ValueError(f"not the header of a WARC record: {header[:40]!r}")
    return fields
