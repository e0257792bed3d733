"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table allows random access to individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# The format's magic numbers, its footer (frame count, flags, magic), and the flag for entries with checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")
_PAIR = struct.Struct("<II")
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``; no record spans two frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int) -> None:
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame, self._entries = bytearray(), []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._frame)
        self._frame += record
        return location

    def finish(self) -> None:
        self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(_PAIR.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._file.write(compressed)
            self._entries.append(_PAIR.pack(len(compressed), len(self._frame)))
            self._frame = bytearray()


class SeekableReader:
    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - _FOOTER.size
        num_frames, flags, magic = (
            _FOOTER.unpack(self._read(footer_offset, _FOOTER.size))
            if footer_offset >= 0
            else (0, 0, None)
        )
        entry_bytes = _PAIR.size + (4 if flags & _CHECKSUM_FLAG else 0)
        if magic != _SEEKABLE_MAGIC or num_frames * entry_bytes > footer_offset:
            raise ValueError("the file does not end in a seek table")
        seek_table = self._read(
            footer_offset - num_frames * entry_bytes, num_frames * entry_bytes
        )
        sizes = (
            _PAIR.unpack_from(seek_table, offset)[0]
            for offset in range(0, len(seek_table), entry_bytes)
        )
        self._starts = list(accumulate(sizes, initial=0))

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._read(start, end - start))

    def _read(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)
