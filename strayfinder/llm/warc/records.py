"""Parsing and serialization of individual WARC records."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

RECORD_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_FIELD = re.compile(rb"([!-9;-~]+):(.*)\r\n", re.DOTALL)
_LENGTH = re.compile(r"[0-9]{1,18}")
_TRAILER = b"\r\n\r\n"
_CHUNK_BYTES = 8192


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize header fields and a content block as a WARC record, omitting fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, _TRAILER])


class ArchiveReader:
    """Reads records at given offsets of a seekable stream of ``size`` bytes."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream, self.size = stream, size
        self._is_compressed = self._read(0, len(GZIP_MAGIC)) == GZIP_MAGIC

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each position in the range that appears to start a complete record."""
        magic = GZIP_MAGIC if self._is_compressed else RECORD_MAGIC
        for match in re.finditer(
            re.escape(magic), self._read(start, end - start + len(magic) - 1)
        ):
            offset = start + match.start()
            try:
                yield offset, (
                    self._inflate(offset)[1]
                    if self._is_compressed
                    else self._frame(offset)[2]
                )
            except InvalidRecordError:
                continue

    def record(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        """Return a record's header fields (keyed by lowercase name), its content block and the next offset."""
        if self._is_compressed:
            content, next_offset = self._inflate(offset)
            fields, block, bytes_read = ArchiveReader(
                io.BytesIO(content), len(content)
            ).record(0)
            if bytes_read < len(content):
                raise InvalidRecordError("a gzip member holds more than one record")
            return fields, block, next_offset
        fields, block_start, next_offset = self._frame(offset)
        return (
            fields,
            self._read(block_start, next_offset - len(_TRAILER) - block_start),
            next_offset,
        )

    def _frame(self, offset: int) -> tuple[dict[str, str], int, int]:
        if self._read(offset, len(_VERSION_LINES[0])) not in _VERSION_LINES:
            raise InvalidRecordError("no version line")
        fields, name = {}, None
        while (line := self._stream.readline()) != b"\r\n":
            if field := _FIELD.fullmatch(line):
                name = field[1].decode().lower()
                fields[name] = field[2].strip().decode(errors="replace")
            elif name and line.startswith((b" ", b"\t")):
                fields[name] += " " + line.strip().decode(errors="replace")
            else:
                raise InvalidRecordError("a malformed header")
        if not _LENGTH.fullmatch(fields.get("content-length", "")):
            raise InvalidRecordError("no content length")
        block_start = self._stream.tell()
        block_end = block_start + int(fields["content-length"])
        if block_end > self.size or self._read(block_end, len(_TRAILER)) != _TRAILER:
            raise InvalidRecordError("the block does not end where its length says")
        return fields, block_start, block_end + len(_TRAILER)

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        self._stream.seek(offset)
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        try:
            while not decompressor.eof and (chunk := self._stream.read(_CHUNK_BYTES)):
                parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise InvalidRecordError(str(error)) from error
        if not decompressor.eof:
            raise InvalidRecordError("a gzip member is cut off")
        return b"".join(parts), self._stream.tell() - len(decompressor.unused_data)

    def _read(self, offset: int, length: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(length)
