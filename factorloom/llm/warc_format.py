"""Find record boundaries and parse WARC records (ISO 28500), plain or gzipped, within a task."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyarrow.fs import FileSystem

VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
BLANK_LINE = b"\r\n\r\n"

_HEADER_FIELD_PATTERN = re.compile(rb"([\w.-]+):(.*)\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_BUFFER_BYTES = 2**20
_INFLATE_BYTES = 2**14
_MAX_MAGIC_BYTES = 10

Record = tuple[dict[str, str], bytes]


class WarcReader:
    """Random-access reader for one WARC file. A ``.gz`` file is read as a series of gzip members."""

    def __init__(self, uri: str) -> None:
        file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        file = file_system.open_input_file(path)
        self._size = file.size()
        self._stream = io.BufferedReader(file, _BUFFER_BYTES)
        self._is_gzipped = uri.endswith(".gz")

    def close(self) -> None:
        self._stream.close()

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each candidate record starting in ``[start, end)``."""
        self._stream.seek(start)
        data = self._stream.read(end - start + _MAX_MAGIC_BYTES)
        for match in (GZIP_MAGIC if self._is_gzipped else VERSION_LINE).finditer(data):
            offset = start + match.start()
            if offset < end and (next_offset := self._successor(offset)):
                yield offset, next_offset

    def records(self, offset: int, end: int) -> Iterator[tuple[int, Record | None]]:
        """Yield ``(offset, record)`` for each record in a validated byte range.

        The record is None where a gzip member contains malformed content.
        """
        while offset < end:
            if self._is_gzipped:
                next_offset = self._successor(offset)
                yield from (
                    (offset, record)
                    for record in self._member_records(offset, next_offset)
                )
                offset = next_offset
            else:
                self._stream.seek(offset)
                yield offset, _read_record(self._stream)
                offset = self._stream.tell()

    def _successor(self, offset: int) -> int | None:
        self._stream.seek(offset)
        if self._is_gzipped:
            return _find_gzip_member_end(self._stream)
        headers = _read_headers(self._stream)
        if headers is None:
            return None
        self._stream.seek(
            min(self._stream.tell() + int(headers["content-length"]), self._size)
        )
        return (
            self._stream.tell()
            if self._stream.read(len(BLANK_LINE)) == BLANK_LINE
            else None
        )

    def _member_records(self, offset: int, end: int) -> Iterator[Record | None]:
        self._stream.seek(offset)
        with gzip.GzipFile(
            fileobj=io.BytesIO(self._stream.read(end - offset))
        ) as member:
            while member.peek(1):
                yield (record := _read_record(member))
                if record is None:
                    return


def split_http_block(headers: dict[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a record block into its HTTP head (None if it is not an HTTP message) and payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    head, _, payload = block.partition(BLANK_LINE)
    return head.decode("latin-1"), payload


def _read_record(stream: BinaryIO) -> Record | None:
    headers = _read_headers(stream)
    if headers is None:
        return None
    # Read in chunks because a corrupt Content-Length may far exceed the available data.
    block = bytearray()
    length = int(headers["content-length"])
    while chunk := stream.read(min(length - len(block), _BUFFER_BYTES)):
        block += chunk
    return (
        (headers, bytes(block)) if stream.read(len(BLANK_LINE)) == BLANK_LINE else None
    )


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Return header fields by lowercase name, or None if malformed or missing Content-Length."""
    if not VERSION_LINE.fullmatch(stream.readline(_MAX_MAGIC_BYTES)):
        return None
    headers, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if field := _HEADER_FIELD_PATTERN.fullmatch(line):
            name = field[1].decode().lower()
            headers[name] = field[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            headers[name] += " " + line.strip().decode(errors="replace")
        else:
            return None
    return (
        headers
        if _CONTENT_LENGTH_PATTERN.fullmatch(headers.get("content-length", ""))
        else None
    )


def _find_gzip_member_end(stream: BinaryIO) -> int | None:
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    try:
        while not decompressor.eof and (chunk := stream.read(_INFLATE_BYTES)):
            decompressor.decompress(chunk)
    except zlib.error:
        return None
    return stream.tell() - len(decompressor.unused_data) if decompressor.eof else None
