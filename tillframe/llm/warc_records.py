"""Parse and format individual WARC records (ISO 28500), uncompressed or one per gzip member."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

# Magic bytes at the start of a record: the WARC version line or the gzip member header.
PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
MAGIC_BYTES = 10

BLANK_LINE = b"\r\n\r\n"
GZIP_WINDOW = 16 + zlib.MAX_WBITS

# Headers with more lines than this are rejected as malformed.
_MAX_FIELDS = 1_000
_CHUNK_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 20


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete WARC record."""


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def open_archive(uri: str) -> BinaryIO:
    filesystem, path = resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting header fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def validate_and_skip_record(
    archive: BinaryIO, file_size: int, compressed: bool
) -> int:
    """Validate the current record without loading it into memory, and return its end offset."""
    if compressed:
        prefix = b""
        for chunk in _decompress_gzip_member(archive):
            prefix += chunk[: MAGIC_BYTES - len(prefix)]
        if not PLAIN_MAGIC.match(prefix):
            raise InvalidRecordError("the gzip member holds something else")
        return archive.tell()
    end = _block_length(_read_header(archive)) + archive.tell() + len(BLANK_LINE)
    if end > file_size:
        raise InvalidRecordError("the block runs past the end of the file")
    archive.seek(end - len(BLANK_LINE))
    if archive.read(len(BLANK_LINE)) != BLANK_LINE:
        raise InvalidRecordError("no empty line follows the block")
    return end


def read_records(
    archive: BinaryIO, compressed: bool
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for the current record, or for every record in its gzip member."""
    member = b"".join(_decompress_gzip_member(archive)) if compressed else b""
    stream = io.BytesIO(member) if compressed else archive
    while True:
        fields = _read_header(stream)
        block = stream.read(_block_length(fields))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise InvalidRecordError("no empty line follows the block")
        yield fields, block
        if stream.tell() >= len(member):
            return


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Parse a record header into a dict keyed by lowercase field name."""
    if not PLAIN_MAGIC.match(stream.read(MAGIC_BYTES)):
        raise InvalidRecordError("there is no version line")
    fields: dict[str, str] = {}
    name = ""
    for _ in range(_MAX_FIELDS):
        line = stream.readline().decode(errors="replace")
        if line == "\r\n":
            return fields
        if line.startswith((" ", "\t")) and name:
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.strip(" \t\r\n")
        else:
            break
    raise InvalidRecordError("the header is malformed")


def _block_length(fields: dict[str, str]) -> int:
    if not re.fullmatch(r"[0-9]{1,18}", length := fields.get("content-length", "")):
        raise InvalidRecordError("the header gives no length")
    return int(length)


def _decompress_gzip_member(archive: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks of the current gzip member, then seek to the end of the member."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    while not decompressor.eof:
        if not (chunk := archive.read(_CHUNK_BYTES)):
            raise InvalidRecordError("the gzip member is cut short")
        try:
            yield decompressor.decompress(chunk)
        except zlib.error as error:
            raise InvalidRecordError(str(error)) from error
    archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)
