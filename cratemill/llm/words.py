"""Vectorized tokenization that stores words as buffer offsets, avoiding per-word Python objects."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from cratemill.llm.arrays import (
    to_list_array,
    offsets,
    segment_ids,
    concat_ranges,
    splitmix64,
    to_struct_array,
)

# Text spans as word offsets and code point offsets. Both are 0-based and end-exclusive.
SPANS_SCHEMA = "array<struct<first_word: int, end_word: int, start: int, end: int>>"

# Words longer than this are rare and are hashed individually.
_LONG_WORD_BYTES = 64

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def byte_class_table(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1, others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_SPACE = byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


class Words:
    """A batch of UTF-8 ``texts`` tokenized into maximal runs of bytes in ``byte_class``.

    Word indices are global across the batch. Text ``i`` has ``counts[i]`` words starting at index
    ``first[i]``, and word ``j`` is ``data[starts[j]:ends[j]]``. Null texts have no words. ``lower``
    lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, byte_class: bytes = NON_SPACE, *, lower: bool = False
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        # Newlines separate the texts and pad the buffer, so 8-byte reads from any word are safe.
        data = b"\n".join([*encoded.to_pylist(), b"\n" * 8])
        self.data = data.lower() if lower else data
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.text_starts = offsets(pc.binary_length(encoded).to_numpy() + 1)
        self._in_word = self.mark(byte_class)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts, self.ends = boundaries.reshape(-1, 2).T.copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text containing each word."""
        return segment_ids(self.counts)

    def mark(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``byte_class``."""
        return np.frombuffer(self.data.translate(byte_class), bool)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_chunks = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        word_hashes = splitmix64(
            first_chunks + np.uint64(prefix_bytes or 0) * np.uint64(2**56 + 1)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            word_hashes[pending] = splitmix64(word_hashes[pending] + chunks)
            pending = pending[remaining_bytes > 8]
        for word_index, start in zip(pending, self.starts[pending]):
            word_hashes[word_index] = xxh64_intdigest(
                self.data[start : start + lengths[word_index]]
            )
        return word_hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word, exclusive end and text index of each ``size``-word sliding window.

        A non-empty text with fewer than ``size`` words yields a single window.
        """
        window_counts = np.maximum(self.counts - size + 1, self.counts > 0)
        first_word = concat_ranges(self.first[:-1], window_counts)
        text_indices = segment_ids(window_counts)
        return (
            first_word,
            np.minimum(first_word + size, self.first[text_indices + 1]),
            text_indices,
        )

    def phrases(self, first_word: np.ndarray, end_word: np.ndarray) -> list[bytes]:
        """Join the words in each range ``[first_word, end_word)`` with single spaces."""
        joined, word_offsets = self._joined
        return [
            joined[a:b]
            for a, b in zip(
                word_offsets[first_word].tolist(), (word_offsets[end_word] - 1).tolist()
            )
        ]

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as 0-based codes, equal only for identical words."""
        joined, word_offsets = self._joined
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        word_array = pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)
        return word_array.dictionary_encode().indices.to_numpy()

    def to_spans(self, first_word: np.ndarray, end_word: np.ndarray) -> pa.ListArray:
        """Convert sorted global word ranges to one ``SPANS_SCHEMA`` list per text."""
        text_indices = np.searchsorted(self.first, first_word, "right") - 1
        continuation_offsets = (
            np.flatnonzero(self.bytes >> 6 == 2) if len(first_word) else []
        )
        text_start, span_start, span_end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.text_starts[text_indices],
                self.starts[first_word],
                self.ends[end_word - 1],
            )
        )
        spans = to_struct_array(
            first_word=first_word - self.first[text_indices],
            end_word=end_word - self.first[text_indices],
            start=span_start - text_start,
            end=span_end - text_start,
        )
        return to_list_array(text_indices, len(self.counts), spans)

    def from_spans(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text ``first_word`` and ``end_word`` values to global word indices."""
        base_indices = np.repeat(
            self.first[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        flat_spans = spans.flatten()
        return tuple(
            flat_spans.field(name).to_numpy() + base_indices
            for name in ("first_word", "end_word")
        )

    @cached_property
    def _joined(self) -> tuple[bytes, np.ndarray]:
        """A buffer of all words, each followed by one space, and their start offsets."""
        keep_mask = self._in_word.copy()
        keep_mask[self.ends] = True
        joined = self.bytes[keep_mask]
        word_offsets = offsets(self.ends - self.starts + 1)
        joined[word_offsets[1:] - 1] = ord(" ")
        return joined.tobytes(), word_offsets
