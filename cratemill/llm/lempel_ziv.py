"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) against one reference block."""

import numpy as np
import pyarrow as pa

from cratemill.llm.arrays import merge_spans, concat_ranges
from cratemill.llm.words import Words


class ReferenceBlock:
    """Concatenated excerpts with a word-level suffix array.

    Excerpt ``i`` occupies positions ``[starts[i], ends[i])``. It is terminated by a unique
    sentinel, so no match extends into the next excerpt.
    """

    def __init__(self, excerpts: pa.Array):
        words = Words(excerpts)
        self.starts = words.first[:-1] + np.arange(len(excerpts))
        self.ends = self.starts + words.counts
        size = len(words.starts) + len(excerpts)
        ranks = np.empty(size, np.int64)
        ranks[self.ends] = np.arange(len(excerpts))
        ranks[concat_ranges(self.starts, words.counts)] = words.codes() + len(excerpts)

        # Prefix doubling: two positions share a rank at level k iff their next 2**k symbols match.
        self._levels = []
        while ranks.max(initial=-1) < size - 1:
            shifted_ranks = np.roll(ranks, -(2 ** len(self._levels)))
            self._levels.append(ranks.astype(np.int32))
            ranks = np.unique(ranks * size + shifted_ranks, return_inverse=True)[1]
        self._ranks = ranks
        self._suffixes = np.argsort(ranks)

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match elsewhere in the block."""
        longest = np.zeros(len(positions), np.int64)
        for direction in (-1, 1):
            adjacent_suffixes = self._suffixes.take(
                self._ranks[positions] + direction, mode="wrap"
            )
            lcp = np.zeros_like(longest)
            for power, level in reversed(list(enumerate(self._levels))):
                lcp += (
                    level[positions + lcp] == level[adjacent_suffixes + lcp]
                ) << power
            longest = np.maximum(longest, lcp)
        return longest

    def repeated_spans(
        self, excerpt_ids: np.ndarray, min_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans of the given excerpts covered by matches of at least ``min_words``.

        All excerpts are factorised greedily in one batch: each factor is the longest match starting
        where the previous one ended, or a literal word. A long match not contained in one factor
        must straddle two consecutive ones, so its possible starts are checked at each boundary.
        """
        spans = [np.empty((2, 0), np.int64)]
        pos = self.starts[excerpt_ids]
        end = self.ends[excerpt_ids]
        prev_pos = pos
        while len(pos):
            length = self.longest_matches(pos)
            next_pos = pos + np.maximum(length, 1)
            spans.append(np.stack([pos, pos + length])[:, length >= min_words])

            min_start = np.maximum(prev_pos, pos - min_words) + 1
            max_start = np.minimum(pos - 1, next_pos - min_words)
            candidate_starts = concat_ranges(
                min_start, np.maximum(max_start - min_start + 1, 0)
            )
            length = self.longest_matches(candidate_starts)
            spans.append(
                np.stack([candidate_starts, candidate_starts + length])[
                    :, length >= min_words
                ]
            )

            unfinished = next_pos < end
            prev_pos = pos[unfinished]
            pos = next_pos[unfinished]
            end = end[unfinished]
        return merge_spans(*np.hstack(spans))
