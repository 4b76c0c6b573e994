"""Restore obfuscated words, such as ``1d10t``, ``s t u p i d`` or ``looooser``.

Obfuscation is modelled as a noisy channel that substitutes homoglyphs for letters, inserts
separators and repeats letters. Each character therefore has several candidate decodings, which form
a lattice. The Viterbi algorithm finds the most likely path under the channel model and a character
4-gram model of the corpus's words. The model resets at every word boundary, so decoding only the
ambiguous words gives the best path through the whole text.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemill.llm.arrays import offsets
from cratemill.llm.tasks import chunk_batches

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
SEPARATORS = " .-_*"

# Channel costs, in nats, of substituting a homoglyph, dropping a separator and dropping a repeat.
_SWAP_COST = 2.0
_SEPARATOR_COST = 1.0
_REPEAT_COST = 0.5

# The model's alphabet: the word boundary, a to z, one symbol for digits and four for other letters.
_SYMBOLS, _BOUNDARY, _DIGIT = 32, 0, 27
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _SYMBOLS ** (_NGRAM_ORDER - 1)

# Bit flags for the edits allowed on a character, in addition to keeping it unchanged.
_MAY_SWAP, _MAY_SEPARATE, _MAY_REPEAT = 1, 2, 4

_REMEMBERED_WORDS = 100_000
_LONGEST_REMEMBERED = 64


def fit_character_model(docs: DataFrame, *, text_column: str = "text") -> np.ndarray:
    """Fit a 4-gram model on all documents and return each 4-gram's last-symbol cost in nats.

    Each task emits one count per distinct 4-gram, of which there are at most 32**4. N-gram orders
    are combined with Witten-Bell interpolation, so a corpus without text gives uniform costs.
    """
    ngrams = (
        docs.select(text_column)
        .toDF("text")
        .mapInArrow(_count_ngrams, "gram int, n bigint")
    )
    totals = ngrams.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    probabilities = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
    for order in range(_NGRAM_ORDER):
        table = counts.reshape(-1, _SYMBOLS**order, _SYMBOLS).sum(axis=0)
        backoff = np.tile(probabilities, (len(table) // len(probabilities), 1))
        n_types = np.maximum(np.count_nonzero(table, axis=1, keepdims=True), 1)
        probabilities = (table + n_types * backoff) / (
            table.sum(axis=1, keepdims=True) + n_types
        )
    return -np.log(probabilities).astype(np.float32).ravel()


class Decoder:
    """Deobfuscates texts using the ``costs`` from ``fit_character_model``."""

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._alphabet = _alphabet()
        self._readings = lru_cache(None)(self._readings)
        self._remembered_path = lru_cache(_REMEMBERED_WORDS)(self._best_path)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and decode each obfuscated word. Nulls become empty strings."""
        joined, codes, text_starts = _lowercase_and_concat(texts)
        symbols = self._alphabet.take(codes, mode="clip")
        edit_flags = _decoding_candidates(codes, symbols)
        ambiguous_positions = np.flatnonzero(edit_flags)
        boundaries = np.flatnonzero((symbols == _BOUNDARY) & (edit_flags == 0))
        next_boundary = np.unique(np.searchsorted(boundaries, ambiguous_positions))
        starts = boundaries[next_boundary - 1] + 1
        ends = boundaries[next_boundary]
        rows = np.searchsorted(text_starts, starts, "right") - 1

        parts = [[] for _ in range(len(texts))]
        pos = text_starts.tolist()
        flags = edit_flags.tobytes()
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
            decode = (
                self._best_path
                if end - start > _LONGEST_REMEMBERED
                else self._remembered_path
            )
            parts[row] += joined[pos[row] : start], decode(
                joined[start:end], flags[start:end]
            )
            pos[row] = end
        tails = (joined[start : end - 1] for start, end in zip(pos, text_starts[1:]))
        return pa.array(
            ["".join([*head, tail]) for head, tail in zip(parts, tails)], pa.string()
        )

    def _readings(
        self, character: str, edit_flags: int
    ) -> list[tuple[str, int, float]]:
        """Return the lattice arcs for one character as (text, symbol, channel cost) tuples."""
        substitutions = HOMOGLYPHS[character] if edit_flags & _MAY_SWAP else ""
        options = [
            (character, 0.0),
            *((letter, _SWAP_COST) for letter in substitutions),
        ]
        arcs = [
            (c, int(self._alphabet.take(ord(c), mode="clip")), cost)
            for c, cost in options
        ]
        if edit_flags & (_MAY_SEPARATE | _MAY_REPEAT):
            arcs.append(
                ("", -1, _REPEAT_COST if edit_flags & _MAY_REPEAT else _SEPARATOR_COST)
            )
        return arcs

    def _best_path(self, word: str, edit_flags: bytes) -> str:
        """Viterbi-decode a word. A state is the last three symbols, and a path is a linked list."""
        best = {0: (0.0, None)}
        for arcs in map(self._readings, word + " ", edit_flags + b"\0"):
            next_best = {}
            for state, (path_cost, path) in best.items():
                for text, symbol, cost in arcs:
                    target, total = state, path_cost + cost
                    if symbol > _BOUNDARY or symbol == _BOUNDARY and state:
                        gram = state * _SYMBOLS + symbol
                        target = gram % _NUM_CONTEXTS if symbol else 0
                        total = total + self._costs[gram]
                    if total < next_best.get(target, (math.inf,))[0]:
                        next_best[target] = total, (path, text)
            best = next_best
        letters, path = [], best[0][1][0]
        while path:
            path, text = path
            letters.append(text)
        return "".join(reversed(letters))


def _alphabet() -> np.ndarray:
    """Map each lowercase code point to its symbol. Code points beyond the table are boundaries."""
    codes = np.arange(2**16, dtype=np.uint32)
    symbols = np.where(
        np.strings.isalpha(codes.view("U1")), _DIGIT + 1 + codes % 4, _BOUNDARY
    )
    symbols[ord("a") : ord("z") + 1] = np.arange(1, _DIGIT)
    symbols[ord("0") : ord("9") + 1] = _DIGIT
    return symbols.astype(np.uint8)


def _lowercase_and_concat(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """Lowercase the texts and concatenate them, with a newline before and after each.

    Returns the joined string, its code points and the start offset of each text.
    """
    lowered = pc.utf8_lower(texts).fill_null("").to_pylist()
    joined = "\n".join(["", *lowered, ""])
    starts = offsets([len(text) + 1 for text in lowered]) + 1
    return joined, np.frombuffer(joined.encode("utf-32-le"), "<u4"), starts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS, np.int64)
    alphabet = _alphabet()
    for batch in chunk_batches(batches):
        symbols = alphabet.take(_lowercase_and_concat(batch["text"])[1], mode="clip")
        grams = symbols.astype(np.int32)
        within_word = True
        for lag in range(1, _NGRAM_ORDER):
            lagged = np.roll(symbols, lag) * within_word
            grams += lagged * np.int32(_SYMBOLS**lag)
            within_word = lagged != _BOUNDARY
        np.add.at(counts, grams, 1)
    # Skip n-gram 0: it represents consecutive boundaries and is not part of any word.
    grams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": grams.astype(np.int32), "n": counts[grams]})


def _decoding_candidates(codes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the edit flags for each character. The text must start and end with a newline."""
    ascii_codes = np.minimum(codes, 128).astype(np.uint8).tobytes()

    def is_in(characters: str) -> np.ndarray:
        table = bytes(chr(code) in characters for code in range(256))
        return np.frombuffer(ascii_codes.translate(table), bool)

    def has_neighbor(mask: np.ndarray, distance: int = 1) -> np.ndarray:
        return np.roll(mask, distance) | np.roll(mask, -distance)

    def is_between(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) & np.roll(mask, -1)

    letter = (symbols != _BOUNDARY) & (symbols != _DIGIT)
    homoglyph = is_in("".join(HOMOGLYPHS))
    separator = is_in(SEPARATORS)
    wordlike = letter | homoglyph
    # A space can be dropped only within a run of three or more isolated characters.
    gap = separator & is_between(wordlike & ~has_neighbor(wordlike))
    droppable = gap & has_neighbor(gap, 2) | separator & (
        codes != ord(" ")
    ) & is_between(wordlike)
    equals_previous = wordlike & (codes == np.roll(codes, 1))
    repeated = equals_previous & has_neighbor(equals_previous)
    flags = (
        homoglyph * np.uint8(_MAY_SWAP)
        | droppable * np.uint8(_MAY_SEPARATE)
        | repeated * np.uint8(_MAY_REPEAT)
    )

    # Leave a run of non-letters, such as a number, unchanged unless it is adjacent to a letter.
    nonalpha = (homoglyph | droppable | (symbols == _DIGIT)).view(np.int8)
    starts, ends = (
        np.flatnonzero(np.diff(nonalpha, prepend=np.int8(0))).reshape(-1, 2).T
    )
    flags[np.flatnonzero(nonalpha)] *= np.repeat(
        letter[starts - 1] | letter[ends], ends - starts
    )
    return flags
