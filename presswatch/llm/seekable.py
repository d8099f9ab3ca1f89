"""The Zstandard seekable format: independent frames, then a seek table with each frame's sizes and checksum.

The seek table is a skippable frame, so any Zstandard tool can still decompress the file as a whole.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from presswatch.llm.ragged import lengths_to_offsets

# Magic numbers and struct layouts from the format specification. All integers are little-endian.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _HEADER_SIZE = "<II", 8
_ENTRY, _ENTRY_SIZE = "<III", 12
_FOOTER, _FOOTER_SIZE = "<IBI", 9


class CorruptFileError(OSError):
    """Raised when a file fails an integrity check or cannot be decompressed."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Appends compressed frames to a stream. Call `finish` to complete the file."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        """Compress `content` and write it as one frame."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write `metadata` as a skippable frame (read by `SeekableReader.note`), followed by the seek table."""
        compressed = self._compressor.compress(metadata)
        self._write(
            struct.pack(_HEADER, _METADATA_MAGIC, len(compressed)) + compressed, b""
        )
        table = self._table + struct.pack(
            _FOOTER, len(self._table) // _ENTRY_SIZE, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(struct.pack(_HEADER, _SEEK_TABLE_MAGIC, len(table)) + table)

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += struct.pack(_ENTRY, len(frame), len(content), _checksum(content))


class SeekableReader:
    """Provides random access to a file, reading only the seek table and the requested frames."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file_size = file.seek(0, 2)
        footer = self._read(max(file_size - _FOOTER_SIZE, 0), _FOOTER_SIZE).ljust(
            _FOOTER_SIZE
        )
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        table_start = file_size - _FOOTER_SIZE - n_frames * _ENTRY_SIZE
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or table_start < 0:
            raise CorruptFileError(
                "The file does not end in a seek table with checksums."
            )
        self._entries = np.frombuffer(
            self._read(table_start, n_frames * _ENTRY_SIZE), "<u4"
        ).reshape(n_frames, 3)
        self._offsets = lengths_to_offsets(self._entries[:, 0])
        if self._offsets[-1] + _HEADER_SIZE != table_start:
            raise CorruptFileError("The seek table does not match the file's size.")

    @property
    def content_sizes(self) -> np.ndarray:
        """The decompressed size of each data frame, in bytes."""
        return self._entries[:-1, 1]

    def frame(self, index: int) -> bytes:
        """Decompress one frame and validate its size and checksum against the seek table."""
        content = self._decompress(index)
        if [len(content), _checksum(content)] != self._entries[index, 1:].tolist():
            raise CorruptFileError(f"Frame {index} does not match its checksum.")
        return content

    def note(self) -> bytes:
        """Return the metadata passed to `SeekableWriter.finish`."""
        return self._decompress(len(self._entries) - 1, _HEADER_SIZE)

    def _decompress(self, index: int, skip_bytes: int = 0) -> bytes:
        compressed = self._read(
            self._offsets[index] + skip_bytes, int(self._entries[index, 0]) - skip_bytes
        )
        try:
            return zstandard.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"Frame {index} cannot be decompressed.") from error

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(int(offset))
        return self._file.read(size)
