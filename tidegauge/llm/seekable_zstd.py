"""The Zstandard seekable format: independent frames followed by a seek table that standard decompressors skip."""

from __future__ import annotations

import io
import itertools
import struct
from collections.abc import Sequence
from typing import BinaryIO

import zstandard

# Magic numbers and little-endian struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


def compress_frame(content: bytes, level: int = 3) -> bytes:
    """Compress `content` into an independent frame that includes the content size and a checksum."""
    return zstandard.ZstdCompressor(level, write_checksum=True).compress(content)


def build_seek_table(frames: Sequence[bytes]) -> bytes:
    """Build the trailing seek table, which lists the compressed and decompressed size of each frame."""
    entries = b"".join(
        struct.pack(_ENTRY_FORMAT, len(frame), zstandard.frame_content_size(frame))
        for frame in frames
    )
    table = entries + struct.pack(_FOOTER_FORMAT, len(frames), 0, _SEEKABLE_MAGIC)
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(table)) + table


class SeekableFile:
    """Random access to the frames of an open file. A missing or inconsistent seek table raises `ValueError`."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_start = file.seek(0, io.SEEK_END) - struct.calcsize(_FOOTER_FORMAT)
        if footer_start < 0:
            raise ValueError("the file is too short to have a seek table")
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_start, struct.calcsize(_FOOTER_FORMAT))
        )
        entries_start = footer_start - n_frames * struct.calcsize(_ENTRY_FORMAT)
        if magic != _SEEKABLE_MAGIC or descriptor or entries_start < 0:
            raise ValueError("the file does not end in a plain seek table")
        entries = struct.iter_unpack(
            _ENTRY_FORMAT, self._read(entries_start, footer_start - entries_start)
        )
        self._starts = list(
            itertools.accumulate((size for size, _ in entries), initial=0)
        )
        if (
            self._starts[-1] + struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
            != entries_start
        ):
            raise ValueError("the seek table does not match the size of the file")

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress only the frame at `index`."""
        start = self._starts[index]
        end = self._starts[index + 1]
        return zstandard.decompress(self._read(start, end - start))

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)
