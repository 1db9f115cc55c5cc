"""Encode WARC 1.1 records (ISO 28500), one per gzip member, and locate them from any byte offset."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_INFLATE_BYTES = 1 << 13
_READ_BYTES = 1 << 20
# Maximum size of a stored (uncompressed) deflate block. Longer runs are interrupted by a block header.
_MAX_STORED_BLOCK_BYTES = 0xFFFF


@dataclass(frozen=True)
class Record:
    """A WARC record and the byte range ``start:end`` of its gzip member. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without any HTTP headers. Transfer and content encodings are not decoded."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def encode_record(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a single gzip member, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


class Archive:
    """A random-access reader for the records of one compressed WARC file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that start in a byte range. Ranges that partition the file yield each exactly once.

        Corrupt bytes are yielded as a record without headers. A reader that starts just before them cannot tell
        the records there from records nested in a payload, so the previous range reads past its end to yield them.
        """
        position = (
            0
            if start == 0
            else next(
                filter(self._is_anchor, self._magic_offsets(start, stop)), self._size
            )
        )
        while position < self._size and (
            position < stop or not self._is_anchor(position)
        ):
            record = self._decode(position)
            if record is None:
                resume_offset = next(
                    filter(self._decode, self._magic_offsets(position + 1, self._size)),
                    self._size,
                )
                record = Record(position, resume_offset, {}, b"")
            yield record
            position = record.end

    def _is_anchor(self, offset: int) -> bool:
        """Return whether a top-level record is guaranteed to start at this offset.

        A payload may itself be an archive, which deflate stores verbatim, so one valid record is not sufficient.
        However, a run of nested records cannot be longer than a stored block or reach the end of the file.
        """
        position = offset
        while position < self._size and position - offset <= _MAX_STORED_BLOCK_BYTES:
            if (record := self._decode(position)) is None:
                return False
            position = record.end
        return True

    def _magic_offsets(self, start: int, stop: int) -> Iterator[int]:
        for offset in range(start, stop, _INFLATE_BYTES):
            window = self._read(
                offset, min(_INFLATE_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1
            )
            match_idx = -1
            while (match_idx := window.find(_GZIP_MAGIC, match_idx + 1)) >= 0:
                yield offset + match_idx

    def _decode(self, start: int) -> Record | None:
        """Decode the record at an offset, or return None if it is truncated or has a bad checksum, header or length."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = start
        while not decompressor.eof:
            chunk = self._read(position, _INFLATE_BYTES)
            position += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
        header_bytes, _, body = bytes(content).partition(_BLANK_LINE)
        unfolded = (
            header_bytes.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        headers = {
            name.strip().lower(): value.strip(" \t") for name, _, value in fields
        }
        length = headers.get("content-length", "")
        if (
            "warc-type" not in headers
            or not length.isdecimal()
            or body[int(length) :] != _BLANK_LINE
        ):
            return None
        return Record(
            start,
            position - len(decompressor.unused_data),
            headers,
            body[: int(length)],
        )

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        if size <= 0:
            return b""
        if (
            not self._buffer_start
            <= offset
            <= self._buffer_start + len(self._buffer) - size
        ):
            self._buffer_start, self._buffer = offset, self._file.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + size
        ]
