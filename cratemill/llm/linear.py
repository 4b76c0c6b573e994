"""Logistic regression over sparse features, fitted on a bounded sample and applied on executors."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemill.llm.arrays import (
    to_list_array,
    offsets,
    segment_ids,
    concat_ranges,
    to_struct_array,
)
from cratemill.sources.scratch import release_materialized, materialize

FEATURES_SCHEMA = "array<struct<index: int, value: float>>"


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``count`` rows, sorted by ``row``."""

    count: int
    row: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow array matching ``FEATURES_SCHEMA``."""
        entries = to_struct_array(index=self.index, value=self.value.astype(np.float32))
        return to_list_array(self.row, self.count, entries)


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with one weight per feature and a bias in log-odds."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return the probability of the positive class (label 1) for each row."""
        terms = self.weights[features.index] * features.value
        logits = self.bias + np.bincount(features.row, terms, features.count)
        return np.exp(-np.logaddexp(0, -logits))


def uniform_hash(column: str) -> Column:
    """Hash the column to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / 2.0**53


def bounded_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect the ``max_rows`` rows with the lowest ``draw``, in ascending order.

    The values of ``draw`` must be distinct. The cutoff is computed from that column alone, so no
    single task holds the features of all sampled rows.
    """
    materialized_df = materialize(df)
    (cutoff,) = (
        materialized_df.select("draw")
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()
    )
    sample = (
        materialized_df.filter(F.col("draw") <= F.lit(cutoff)).toArrow().sort_by("draw")
    )
    release_materialized(materialized_df)
    return sample


def fit_logistic(
    sample: pa.Table,
    feature_count: int,
    *,
    bias: float = 0.0,
    non_negative: bool = False,
    rate: float = 1.0,
    steps: int = 1500,
    batch_rows: int = 128,
) -> LinearModel:
    """Fit a logistic regression of ``target`` (hard or soft labels) on ``features`` with AdaGrad.

    Training starts from ``bias`` and runs ``steps`` mini-batches with a fixed seed, so the same
    sample gives the same model. A low learning ``rate`` keeps the weights small, which spreads them
    across co-occurring features. An empty sample returns the initial model.
    """
    features = sample["features"].combine_chunks()
    lengths = features.value_lengths().to_numpy()
    targets = sample["target"].to_numpy()
    indices, values = (field.to_numpy() for field in features.flatten().flatten())
    starts = offsets(lengths)
    rng = np.random.default_rng(0)
    weights = np.append(np.zeros(feature_count), bias)
    grad_sq_sum = np.ones(feature_count + 1)
    for _ in range(steps if len(sample) else 0):
        rows = rng.integers(len(sample), size=min(batch_rows, len(sample)))
        entries = concat_ranges(starts[rows], lengths[rows])
        batch = SparseFeatures(
            len(rows), segment_ids(lengths[rows]), indices[entries], values[entries]
        )
        errors = (
            LinearModel(weights[:-1], weights[-1]).probabilities(batch) - targets[rows]
        )
        feature_gradient = np.bincount(
            batch.index, errors[batch.row] * batch.value, feature_count
        )
        gradient = np.append(feature_gradient, errors.sum())
        grad_sq_sum += gradient**2
        weights -= rate * gradient / np.sqrt(grad_sq_sum)
        if non_negative:
            weights[:-1] = np.maximum(weights[:-1], 0)
    return LinearModel(weights[:-1], float(weights[-1]))
