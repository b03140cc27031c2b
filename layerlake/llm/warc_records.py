"""Serialize and parse single WARC records (ISO 28500), uncompressed or one gzip member each."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_FIRST_READ, _LARGEST_READ = 2**12, 2**16
_VERSION_PATTERN = re.compile(rb"WARC/1\.\d\r\n")
_HEADER_FIELDS_PATTERN = re.compile(rb"(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*+")


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the raw body for an HTTP message, or the entire content block otherwise."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting header fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def _read_chunks(source: pa.NativeFile, offset: int) -> Iterator[bytes]:
    read_size = _FIRST_READ
    while chunk := source.read_at(read_size, offset):
        yield chunk
        offset = offset + len(chunk)
        read_size = min(2 * read_size, _LARGEST_READ)


def _header(chunks: Iterator[bytes]) -> tuple[dict[str, str], int, bytes]:
    """Parse a leading WARC header and return its fields, its size and the bytes consumed.

    Reading stops at the first invalid header line, so false-positive magic bytes are cheap to reject.
    """
    data = b""
    for chunk in chunks:
        data += chunk
        if not (version := _VERSION_PATTERN.match(data)):
            if len(data) < len(b"WARC/1.1\r\n"):
                continue
            break
        end = _HEADER_FIELDS_PATTERN.match(data, version.end()).end()
        if data.startswith(b"\r\n", end):
            text = re.sub(
                r"\r\n[ \t]+", " ", data[version.end() : end].decode(errors="replace")
            )
            lines = (line.partition(":") for line in text.split("\r\n")[:-1])
            fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
            if "warc-type" in fields and fields.get("content-length", "").isdecimal():
                return fields, end + 2, data
        if data.find(b"\n", end) >= 0:
            break
    raise ValueError("No WARC header begins here.")


class _GzipMember:
    """Iterable over a gzip member's decompressed chunks. Once exhausted, ``end`` is its end offset."""

    def __init__(self, source: pa.NativeFile, offset: int):
        self._source, self.end = source, offset

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        for chunk in _read_chunks(self._source, self.end):
            yield decompressor.decompress(chunk)
            self.end += len(chunk) - len(decompressor.unused_data)
            if decompressor.eof:
                return
        raise ValueError("The gzip member is cut off.")


def find_record_end(source: pa.NativeFile, offset: int, compressed: bool) -> int | None:
    """Return the end offset of a well-formed record at ``offset``, or None if there is none.

    The record's content is not retained in memory.
    """
    try:
        if compressed:
            member = _GzipMember(source, offset)
            fields, header_size, consumed = _header(chunks := iter(member))
            decompressed_size = len(consumed) + sum(map(len, chunks))
            expected_size = (
                header_size + int(fields["content-length"]) + len(BLANK_LINE)
            )
            return member.end if decompressed_size == expected_size else None
        fields, header_size, _ = _header(_read_chunks(source, offset))
    except (ValueError, zlib.error):
        return None
    end = offset + header_size + int(fields["content-length"]) + len(BLANK_LINE)
    is_terminated = (
        end <= source.size() and source.read_at(4, end - len(BLANK_LINE)) == BLANK_LINE
    )
    return end if is_terminated else None


def parse_record(record_bytes: bytes) -> WarcRecord:
    """Parse the bytes of exactly one record, decompressing them if needed."""
    data = (
        zlib.decompress(record_bytes, _GZIP_WBITS)
        if record_bytes.startswith(GZIP_MAGIC)
        else record_bytes
    )
    fields, header_size, _ = _header(iter([data]))
    return WarcRecord(
        fields, data[header_size : header_size + int(fields["content-length"])]
    )
