"""Encode and parse WARC records (ISO 28500): a version line, header fields and a content block."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_LINE_END = b"\r\n"
_RECORD_END = _LINE_END * 2
_CHUNK_BYTES = 1 << 20

# Far larger than any real header. Bounds memory use when the input is not a WARC file.
_MAX_HEADER_BYTES = 64 << 20


class MalformedArchive(ValueError):
    """Raised when a stream contains an invalid or truncated WARC record."""


class Header(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _RECORD_END + block + _RECORD_END


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next record's header, or return None at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchive(f"a record begins with {line[:20]!r}")

    raw, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES - len(raw))) not in (
        _LINE_END,
        b"\n",
    ):
        if not line:
            raise MalformedArchive("a header does not end")
        raw += line
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise MalformedArchive("a record does not state its length")
    return Header(bytes(raw + line), fields)


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield the content block that follows ``header`` in chunks of bounded size."""
    remaining_bytes = int(header.fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise MalformedArchive("a record is cut off")
        remaining_bytes -= len(chunk)
        yield chunk


def iter_record_chunks(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield the record's raw header, content block chunks and terminator."""
    yield header.raw
    yield from read_block(stream, header)
    yield _RECORD_END


def extract_payload(header: Header, block: bytes) -> bytes:
    """Return the content block, stripping the HTTP header if it is an HTTP message."""
    is_http = header.fields.get("content-type", "").startswith("application/http")
    return block.partition(_RECORD_END)[2] if is_http else block
