"""Encode WARC 1.1 records as gzip members, and scan for them from any byte offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"

_BUFFER_BYTES = 2**20
_INFLATE_BYTES = 2**13

# Upper bound on the size of a stored (uncompressed) DEFLATE block.
_MAX_STORED_BLOCK_BYTES = 2**16


class WarcRecord(NamedTuple):
    """A WARC record with lowercased header names and its byte range in the file."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def gzip_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return zlib.compress(
        _BLANK_LINE.join([header_bytes, block, b""]), compression_level, _GZIP_WBITS
    )


def extract_payload(record: WarcRecord) -> bytes:
    """Return a record's content block with any HTTP headers stripped."""
    is_http = record.headers.get("content-type", "").startswith("application/http")
    return record.block.partition(_BLANK_LINE)[2] if is_http else record.block


def _parse_record(offset: int, end: int, content: bytes) -> WarcRecord | None:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    block = body.removesuffix(_BLANK_LINE)
    is_complete = len(block) < len(body) and headers.get("content-length") == str(
        len(block)
    )
    return (
        WarcRecord(offset, end, headers, block)
        if is_complete and "warc-type" in headers
        else None
    )


class RecordScanner:
    """Reads the WARC records that start within a byte range of a file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer_start, self._buffer = 0, b""

    def _read(self, offset: int) -> bytes:
        start = offset - self._buffer_start
        length = min(_INFLATE_BYTES, self._size - offset)
        if start < 0 or start + length > len(self._buffer):
            start, self._buffer_start = 0, offset
            self._buffer = self._file.read_at(_BUFFER_BYTES, offset)
        return self._buffer[start : start + length]

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Decode the gzip member at ``offset``; return None on a bad checksum or WARC headers."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            if not (data := self._read(end)):
                return None
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)]):
                return None
            end += len(data)
        return _parse_record(
            offset, end - len(decompressor.unused_data), bytes(content)
        )

    def _is_boundary(self, offset: int) -> bool:
        """Check that valid records run from ``offset`` past the stored block size limit or to EOF.

        An archive nested in a payload can appear as valid members, but only within a stored block.
        """
        target_offset = min(offset + _MAX_STORED_BLOCK_BYTES, self._size)
        while offset < target_offset and (record := self._record_at(offset)):
            offset = record.end
        return offset >= target_offset

    def _first_boundary(self, start: int, end: int) -> int | None:
        while start < end:
            data = self._read(start)
            if (magic_index := data.find(_GZIP_MAGIC)) < 0:
                start += max(len(data) - len(_GZIP_MAGIC) + 1, 1)
            elif start + magic_index < end and self._is_boundary(start + magic_index):
                return start + magic_index
            else:
                start += magic_index + 1
        return None

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in ``[start, end)``; raise ``ValueError`` on corruption.

        Each reader also validates the boundary after its split, where the next reader begins.
        If all splits of a file are read successfully, no record can have been skipped.
        """
        end = min(end, self._size)
        if (offset := self._first_boundary(start, end) if start else 0) is None:
            return
        while offset < end and (record := self._record_at(offset)):
            yield record
            offset = record.end
        if not self._is_boundary(offset):
            raise ValueError(f"the archive is damaged at or soon after byte {offset}")
