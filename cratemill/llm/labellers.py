"""Heuristic labelling functions for text quality, and a label model of their accuracies.

The labellers overlap on purpose, so each kind of low-quality text triggers several. None depends on
a language-specific vocabulary.
"""

from dataclasses import dataclass

import numpy as np

from cratemill.llm.arrays import find_runs, splitmix64
from cratemill.llm.words import ALPHANUMERIC, Words, byte_class_table
from cratemill.operators.graph import IterationLimitError

GOOD, ABSTAIN, BAD = 1, 0, -1

# A labeller votes GOOD at or below its first threshold, BAD at or above its second, else ABSTAIN.
THRESHOLDS = {
    "symbol_share": (0.02, 0.04),
    "non_letter_share": (0.08, 0.12),
    "capital_share": (0.12, 0.25),
    "odd_word_share": (0.08, 0.20),
    "marked_word_share": (0.40, 0.50),
    "long_word_share": (0.10, 0.30),
    "stutter_share": (0.06, 0.20),
    "echo_share": (0.20, 0.40),
    "repeated_pair_share": (0.25, 0.45),
    "inverse_length": (1 / 20, 1 / 4),
}

_LETTERS = byte_class_table(rb"[A-Za-z\x80-\xFF]")
_CAPITALS = byte_class_table(rb"[A-Z]")
_SYMBOLS = byte_class_table(rb"[\x00-\x08\x0E-\x1F#$%&*+<=>@\[\\\]^_`{|}~\x7F]")
_LONG_WORD_BYTES = 30
_REPEAT_WINDOW_WORDS = 5


def compute_signals(words: Words) -> dict[str, np.ndarray]:
    """Compute each labeller's signal per text. Texts without words get the worst value, 1."""

    def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.ones(len(denominator)), where=denominator > 0
        )

    def count_bytes(byte_class: bytes) -> np.ndarray:
        return np.add.reduceat(
            words.mark(byte_class), words.text_starts[:-1], dtype=np.int32
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return safe_ratio(
            np.bincount(words.owner[mask], minlength=len(words.counts)), words.counts
        )

    lengths = words.ends - words.starts
    hashes = words.hashes()
    non_space_bytes = np.bincount(words.owner, lengths, len(words.counts))
    is_alnum = words.mark(ALPHANUMERIC)
    ends_in_punct = ~is_alnum[words.ends - 1]
    lag_matches = [
        hashes == lag_word_values(words, hashes, lag)
        for lag in range(1, _REPEAT_WINDOW_WORDS + 1)
    ]
    bigram_hashes = (
        splitmix64(splitmix64(hashes) + lag_word_values(words, hashes)) >> 32
    )
    sorted_bigrams = np.sort(words.owner << 32 | bigram_hashes.astype(np.int64))
    is_repeated_bigram = np.ones(len(bigram_hashes), bool)
    is_repeated_bigram[find_runs(sorted_bigrams)[0]] = False
    return {
        "symbol_share": safe_ratio(count_bytes(_SYMBOLS), non_space_bytes),
        "non_letter_share": safe_ratio(
            non_space_bytes - count_bytes(_LETTERS), non_space_bytes
        ),
        "capital_share": safe_ratio(count_bytes(_CAPITALS), non_space_bytes),
        "odd_word_share": word_fraction(ends_in_punct & ~is_alnum[words.ends - 2]),
        "marked_word_share": word_fraction(ends_in_punct),
        "long_word_share": word_fraction(lengths > _LONG_WORD_BYTES),
        "stutter_share": word_fraction(lag_matches[0]),
        "echo_share": word_fraction(np.logical_or.reduce(lag_matches)),
        "repeated_pair_share": word_fraction(is_repeated_bigram),
        "inverse_length": safe_ratio(1, words.counts),
    }


def lag_word_values(words: Words, values: np.ndarray, lag: int = 1) -> np.ndarray:
    """Return the value ``lag`` words earlier in the same text for each word, or 0 if none."""
    shifted = np.zeros_like(values)
    shifted[lag:] = values[:-lag] * (words.owner[lag:] == words.owner[:-lag])
    return shifted


def compute_votes(words: Words) -> np.ndarray:
    """Return the vote matrix: a row per text and a column per labeller, in ``THRESHOLDS`` order."""
    signals = compute_signals(words)
    values = np.column_stack([signals[name] for name in THRESHOLDS])
    good_max, bad_min = np.transpose(list(THRESHOLDS.values()))
    return np.select(
        [values <= good_max, values >= bad_min], [GOOD, BAD], ABSTAIN
    ).astype(np.int8)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labeller's accuracy on good and bad texts."""

    prior: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each row of ``votes``."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        log_likelihood_ratio = (votes == GOOD) @ good_weights - (
            votes == BAD
        ) @ bad_weights
        return np.exp(
            -np.logaddexp(
                0, -log_likelihood_ratio - np.log(self.prior / (1 - self.prior))
            )
        )


def fit_label_model(
    vote_patterns: np.ndarray,
    counts: np.ndarray,
    tolerance: float = 1e-6,
    max_steps: int = 100_000,
) -> LabelModel:
    """Estimate labeller accuracies without ground truth, using EM (Dawid and Skene, 1979).

    ``vote_patterns`` holds the distinct rows of votes, and ``counts`` the number of texts with
    each. Accuracies are smoothed with pseudo-counts of two correct votes and one incorrect vote,
    which keeps them stable on small inputs.
    """

    def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
        return (weights @ (vote_patterns == label) + 2) / (
            weights @ (vote_patterns != ABSTAIN) + 3
        )

    p_good = ((vote_patterns == BAD).sum(axis=1) < 2).astype(float)
    for _ in range(max_steps):
        model = LabelModel(
            float((counts @ p_good + 1) / (counts.sum() + 2)),
            estimate_accuracy(counts * p_good, GOOD),
            estimate_accuracy(counts * (1 - p_good), BAD),
        )
        p_good, prev_p_good = model.posterior(vote_patterns), p_good
        if np.abs(p_good - prev_p_good).max(initial=0) <= tolerance:
            return model
    raise IterationLimitError(
        f"the label model had not settled after {max_steps} steps"
    )
