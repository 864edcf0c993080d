"""Encode WARC records (ISO 28500) as gzip members, and locate them from any byte offset."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_SIGNATURE = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 13
# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 0xFFFF


class CorruptArchiveError(ValueError):
    """No valid record was found at an expected record boundary."""


class Record(NamedTuple):
    """A record and the byte range of its gzip member in the file. Header names are lower-cased."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def serialize_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialise a WARC or HTTP message, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def parse_message(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into headers and body, unfolding header lines that start with whitespace."""
    head, _, body = content.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    record = (
        serialize_message("WARC/1.1", {**headers, "Content-Length": len(block)}, block)
        + _BLANK_LINE
    )
    return zlib.compress(record, wbits=_GZIP_WBITS)


def _read_record_at(file: BinaryIO, offset: int) -> Record | None:
    """Read the record at ``offset``; return None if its checksum, headers or length are invalid."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        chunk = file.read(_CHUNK_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not _SIGNATURE.startswith(content[: len(_SIGNATURE)]):
            return None
    headers, body = parse_message(bytes(content))
    length = headers.get("content-length", "")
    if (
        "warc-type" not in headers
        or not length.isdecimal()
        or body[int(length) :] != _BLANK_LINE
    ):
        return None
    return Record(
        offset,
        file.tell() - len(decompressor.unused_data),
        headers,
        body[: int(length)],
    )


def _find_next_gzip_magic(file: BinaryIO, offset: int, end: int) -> int:
    """Return the offset of the next gzip magic bytes, or at least ``end`` if none precede it."""
    while offset < end:
        file.seek(offset)
        if (
            index := file.read(_CHUNK_BYTES + len(_GZIP_MAGIC) - 1).find(_GZIP_MAGIC)
        ) >= 0:
            return offset + index
        offset += _CHUNK_BYTES
    return offset


def _find_chain_break(file: BinaryIO, file_size: int, start: int) -> int | None:
    """Return the offset where records from ``start`` stop parsing, or None if they are top-level.

    A payload may itself be an archive whose members deflate stores verbatim. A chain of such nested
    records cannot be longer than one stored block or reach the end of the file.
    """
    offset = start
    while offset < file_size and offset - start <= _MAX_STORED_BLOCK_BYTES:
        if not (record := _read_record_at(file, offset)):
            return offset
        offset = record.end
    return None


def iter_records_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[Record]:
    """Yield the records whose gzip members start in ``[start, end)``, even if they end past it."""
    offset = start
    if start:
        offset = _find_next_gzip_magic(file, start, end)
        while (
            offset < end
            and (bad_offset := _find_chain_break(file, file_size, offset)) is not None
        ):
            offset = _find_next_gzip_magic(file, bad_offset + 1, end)
        if offset >= end:
            return
    while offset < end and (record := _read_record_at(file, offset)):
        yield record
        offset = record.end
    # Report corruption here: the next range would mistake records just before it for nested ones.
    if (bad_offset := _find_chain_break(file, file_size, offset)) is not None:
        raise CorruptArchiveError(f"no valid record at byte {bad_offset}")
