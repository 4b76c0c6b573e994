"""Read and write the Zstandard Seekable Format, which any Zstandard tool can decompress in full.

A file consists of independent data frames, a skippable frame with metadata (the ``note``), and a
skippable frame with the seek table. The seek table lists each frame's compressed size, decompressed
size and checksum.
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor, ZstdError

from cratemill.llm.arrays import offsets

# Magic numbers for the two skippable frames and the footer, plus the footer's checksum flag.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class DamagedFileError(ValueError):
    """Raised when a file's seek table or one of its frames is corrupt."""


class FrameWriter:
    """Appends frames to ``sink``. The file is readable once ``finish`` has been called."""

    def __init__(self, sink: pa.NativeFile, level: int):
        self._sink = sink
        self._compressor = ZstdCompressor(level)
        self._entries = bytearray()

    def add(self, payloads: Iterable[bytes]) -> None:
        """Compress and write each payload as a separate frame."""
        self._sink.write(
            b"".join(self._list(self._compressor.compress(p), p) for p in payloads)
        )

    def finish(self, note: bytes) -> None:
        """Write the ``note`` metadata with its checksum, followed by the seek table."""
        checksummed_note = struct.pack("<I", _checksum(note)) + note
        self._sink.write(
            self._list(_build_skippable_frame(_NOTE_MAGIC, checksummed_note), b"")
        )
        num_frames = len(self._entries) // struct.calcsize(_ENTRY)
        footer = struct.pack(_FOOTER, num_frames, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._sink.write(
            _build_skippable_frame(_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _list(self, frame: bytes, payload: bytes) -> bytes:
        self._entries += struct.pack(
            _ENTRY, len(frame), len(payload), _checksum(payload)
        )
        return frame


class FrameReader:
    """Loads the seek table and ``note`` metadata from ``source``, then reads frames on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = ZstdDecompressor()
        header_size, entry_size, footer_size = map(
            struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
        )
        table_end = source.size() - footer_size
        _require(table_end > 0, "the file is too short")
        num_frames, *flags_and_magic = struct.unpack(
            _FOOTER, source.read_at(footer_size, table_end)
        )
        _require(
            flags_and_magic == [_HAS_CHECKSUMS, _FOOTER_MAGIC],
            "the file ends in no seek table",
        )
        table_start = table_end - num_frames * entry_size
        _require(0 < table_start < table_end, "the seek table does not fit the file")
        table = np.frombuffer(
            source.read_at(num_frames * entry_size, table_start), "<u4"
        ).reshape(-1, 3)
        self._starts = offsets(table[:, 0])
        _require(
            self._starts[-1] + header_size == table_start,
            "the frames do not fill the file",
        )
        self.sizes = table[:-1, 1]
        self._checksums = table[:-1, 2]

        checksummed_note = self._stored(num_frames - 1)[header_size:]
        self.note = checksummed_note[4:]
        _require(
            checksummed_note[:4] == struct.pack("<I", _checksum(self.note)),
            "the note has changed",
        )

    def read(self, frame_index: int) -> bytes:
        """Decompress one frame and return its payload after verifying its size and checksum."""
        try:
            payload = self._decompressor.decompress(self._stored(frame_index))
        except ZstdError as error:
            raise DamagedFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        expected = self.sizes[frame_index], self._checksums[frame_index]
        _require(
            (len(payload), _checksum(payload)) == expected,
            f"frame {frame_index} has changed",
        )
        return payload

    def _stored(self, frame_index: int) -> bytes:
        start, end = self._starts[frame_index : frame_index + 2].tolist()
        return self._source.read_at(end - start, start)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


def _checksum(payload: bytes) -> int:
    return xxh64_intdigest(payload) & 0xFFFFFFFF


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise DamagedFileError(message)
