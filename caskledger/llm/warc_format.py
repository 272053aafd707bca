"""Serialise and parse single WARC records (ISO 28500), uncompressed or as one gzip member each."""

import re
import zlib
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_FIELD_PATTERN = re.compile(rb"(?:([!-9;-~]+):|[ \t])(.*)\r\n")
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_INFLATE_BYTES = 4096


class MalformedRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


def serialise_record(fields: dict[str, str], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def read_header(stream: BinaryIO) -> dict[str, str]:
    """Parse the record header at the current position into fields keyed by lower-case name."""
    if not _VERSION_PATTERN.fullmatch(stream.readline(16)):
        raise MalformedRecordError("no version line")
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        field = _FIELD_PATTERN.fullmatch(line)
        if not field or not (field[1] or name):
            raise MalformedRecordError("a header line is not a field")
        value = field[2].strip().decode(errors="replace")
        if field[1]:
            name = field[1].decode().lower()
        fields[name] = value if field[1] else f"{fields[name]} {value}"
    if not _LENGTH_PATTERN.fullmatch(fields.get("content-length", "")):
        raise MalformedRecordError("no length")
    return fields


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes]:
    """Read one record and return its fields, HTTP header (empty if absent) and payload."""
    fields = read_header(stream)
    block = stream.read(int(fields["content-length"]))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise MalformedRecordError("the block is not as long as its header says")
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, b"", block
    http_header, _, payload = block.partition(_BLANK_LINE)
    return fields, http_header, payload


def find_next_record_offset(
    stream: BinaryIO, offset: int, compressed: bool
) -> int | None:
    """Return the next record's offset, or None if ``offset`` does not look like a record start."""
    stream.seek(offset)
    try:
        if compressed:
            return _find_gzip_member_end(stream)
        length = int(read_header(stream)["content-length"])
        return stream.tell() + length + len(_BLANK_LINE)
    except (MalformedRecordError, zlib.error):
        return None


def _find_gzip_member_end(stream: BinaryIO) -> int:
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        if not (chunk := stream.read(_INFLATE_BYTES)):
            raise MalformedRecordError("the gzip member does not end")
        decompressor.decompress(chunk)
    return stream.tell() - len(decompressor.unused_data)
