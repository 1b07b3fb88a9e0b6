"""Format and parse WARC 1.1 (ISO 28500) records: a header of named fields, a content block, and two CRLFs."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + 2 * _LINE_END
    )


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line. Return empty bytes at EOF."""
    while (header := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if header and not header.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {header[:40]!r}")
    line = header
    while line.strip(_LINE_END):
        line = stream.readline(_MAX_HEADER_BYTES - len(header))
        if not line.endswith(b"\n"):
            raise ValueError("a record's header does not end")
        header += line
    return header


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lower-case field name. Duplicate fields keep the last value."""
    lines = _LINE_CONTINUATION.sub(" ", header.decode(errors="replace")).split("\n")[1:]
    fields = {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no Content-Length")
    return fields


def iter_record_body(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block in bounded-size chunks, followed by the CRLFs that terminate the record."""
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise ValueError("a record is shorter than its Content-Length")
        remaining_bytes -= len(chunk)
        yield chunk
    yield 2 * _LINE_END


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a complete record into its header fields and payload (the content block without any HTTP header)."""
    header, block = _BLANK_LINE.split(record, 1)
    fields = parse_fields(header)
    block = block[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        block = b"".join(_BLANK_LINE.split(block, 1)[1:])
    return fields, block
