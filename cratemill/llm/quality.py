"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labellers vote on every document, and expectation-maximisation estimates their accuracies
from their agreement. The posterior labels then train a linear scorer over hashed words and word
shapes, which generalises to documents on which the labellers abstain (Ratner et al., 2016).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemill.llm.arrays import find_runs, splitmix64
from cratemill.llm.labellers import (
    THRESHOLDS,
    LabelModel,
    lag_word_values,
    fit_label_model,
    compute_votes,
)
from cratemill.llm.linear import (
    FEATURES_SCHEMA,
    SparseFeatures,
    LinearModel,
    bounded_sample,
    uniform_hash,
    fit_logistic,
)
from cratemill.llm.tasks import chunked_text_udf
from cratemill.llm.words import Words

# Word-shape lookup: letters and digits map to their character class, other bytes to themselves.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = _BYTE_SHAPE_TABLE[128:] = ord("a")
_BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")

# Added to the word count to smooth term frequencies, which are noisy for very short texts.
_DAMPING_WORDS = 20


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the linear scorer trained on its probabilistic labels."""

    labellers: LabelModel
    scorer: LinearModel


def fit_quality_model(
    docs_df: DataFrame,
    *,
    max_training_rows: int = 10_000,
    num_buckets: int = 2**14,
    text_column: str = "text",
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on a sample of distinct texts.

    Votes are aggregated by pattern, and the ten labellers produce at most 3**10 patterns. The
    sample is selected by hash, and has at most ``max_training_rows`` rows of at most
    ``num_buckets`` features. With empty input, the scorer gives 0.5 to every text with words.
    """
    texts_df = docs_df.select(F.col(text_column).alias("text"))
    votes = chunked_text_udf(_compute_vote_patterns, "array<tinyint>")("text").alias(
        "ballot"
    )
    pattern_counts_df = texts_df.groupBy(votes).agg(
        F.count("*").alias("count"), F.approx_count_distinct("text").alias("distinct")
    )
    patterns = pattern_counts_df.toArrow()
    label_model = fit_label_model(
        _to_vote_matrix(patterns["ballot"]), patterns["count"].to_numpy()
    )

    sample_fraction = max_training_rows / max(
        1, int(patterns["distinct"].to_numpy().sum())
    )
    hashed_df = texts_df.withColumn("draw", uniform_hash("text"))
    features_udf = chunked_text_udf(
        lambda chunk: _extract_features(chunk, num_buckets).to_arrow(), FEATURES_SCHEMA
    )
    sampled_df = hashed_df.filter(F.col("draw") < sample_fraction).distinct()
    features_df = sampled_df.select(
        "draw", votes, features_udf("text").alias("features")
    )
    sample = bounded_sample(features_df, max_training_rows)
    labelled_sample = sample.append_column(
        "target", [label_model.posterior(_to_vote_matrix(sample["ballot"]))]
    )
    return QualityModel(
        label_model,
        fit_logistic(labelled_sample, num_buckets, steps=1000, batch_rows=64),
    )


def score_quality(
    docs_df: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``quality_score`` (probability of being good) and ``keep`` (score >= ``threshold``).

    Requires no shuffle. Null, empty and blank texts score 0, and long texts are not truncated. Rows
    are scored independently, so duplicates and nulls in other columns are preserved. Empty input
    returns an empty result. Existing columns with the same names are overwritten.
    """
    score = chunked_text_udf(partial(_predict_scores, model.scorer), "double")(
        text_column
    )
    return docs_df.withColumns({"quality_score": score, "keep": score >= threshold})


def _compute_vote_patterns(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        compute_votes(Words(texts)).ravel(), len(THRESHOLDS)
    )


def _to_vote_matrix(votes: pa.ChunkedArray) -> np.ndarray:
    return votes.combine_chunks().flatten().to_numpy().reshape(-1, len(THRESHOLDS))


def _extract_features(texts: pa.Array, num_buckets: int) -> SparseFeatures:
    """Hash words, word shapes and shape bigrams into buckets, weighted by square-root frequency."""
    words = Words(texts)
    hashes = words.hashes()
    first, second_last, last = (
        _BYTE_SHAPE_TABLE[words.bytes[positions]]
        for positions in (
            words.starts,
            np.maximum(words.ends - 2, words.starts),
            words.ends - 1,
        )
    )
    is_repeat = (hashes == lag_word_values(words, hashes)).astype(np.uint64)
    shapes = is_repeat << 24 | first << 16 | second_last << 8 | last
    feature_hashes = (
        hashes,
        splitmix64(shapes),
        splitmix64(shapes << 32 | lag_word_values(words, shapes)),
    )
    bucket_ids = (np.stack(feature_hashes) >> 32).astype(np.int64) * num_buckets >> 32
    flat_indices = np.sort(words.owner * num_buckets + bucket_ids, axis=None)
    starts, counts = find_runs(flat_indices)
    row, index = np.divmod(flat_indices[starts], num_buckets)
    return SparseFeatures(
        len(texts), row, index, np.sqrt(counts / (words.counts[row] + _DAMPING_WORDS))
    )


def _predict_scores(scorer: LinearModel, texts: pa.Array) -> np.ndarray:
    features = _extract_features(texts, len(scorer.weights))
    return scorer.probabilities(features) * (
        np.bincount(features.row, minlength=len(texts)) > 0
    )
