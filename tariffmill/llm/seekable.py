"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes in a skippable frame.

Any Zstandard tool can decompress the whole file. The seek table allows random access to individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and struct layouts for the skippable frame header, seek table entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class SeekableWriter:
    """Writes frames to ``file``. ``size`` is the number of compressed bytes written so far."""

    def __init__(self, file: BinaryIO, level: int = 3):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []
        self.size = 0

    def add_frame(self, content: bytes) -> int:
        """Compress ``content`` as an independent frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )
        self.size += len(frame)
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Reads individual frames from a ``file`` finished by :class:`SeekableWriter`. Raises ``ValueError`` if corrupt."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - struct.calcsize(_FOOTER)
        num_frames, descriptor, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, struct.calcsize(_FOOTER))
        )
        if (descriptor, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise ValueError("the bundle does not end in a seek table")
        table_size = num_frames * struct.calcsize(_ENTRY)
        self._entries = list(
            struct.iter_unpack(
                _ENTRY, self._read(footer_offset - table_size, table_size)
            )
        )
        self._offsets = list(
            accumulate((size for size, _, _ in self._entries), initial=0)
        )

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        compressed_size, content_size, checksum = self._entries[index]
        try:
            content = self._decompressor.decompress(
                self._read(self._offsets[index], compressed_size)
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if (len(content), _checksum(content)) != (content_size, checksum):
            raise ValueError(f"frame {index} is damaged")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise ValueError("the bundle does not end in a seek table")
        self._file.seek(offset)
        return self._file.read(size)


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
