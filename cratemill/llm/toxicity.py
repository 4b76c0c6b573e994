"""Toxicity scoring on deobfuscated text.

Each text is first normalized by ``deobfuscation``. Its *terms* are the resulting words and their
stems. The terms most strongly associated with toxic labels form a lexicon, and their counts are the
features of a logistic regression model. Weights are non-negative, so padding an insult with
harmless text does not lower its score.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemill.llm.arrays import find_runs
from cratemill.llm.deobfuscation import Decoder, fit_character_model
from cratemill.llm.linear import (
    FEATURES_SCHEMA,
    SparseFeatures,
    LinearModel,
    bounded_sample,
    uniform_hash,
    fit_logistic,
)
from cratemill.llm.tasks import chunk_batches, broadcast_per_worker, chunked_text_udf
from cratemill.llm.words import ALPHANUMERIC, Words
from cratemill.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with,
)

# Prefix lengths, in bytes, of the stems emitted with each word so that inflected forms also match.
# Shorter stems are too often harmless words themselves.
_STEM_BYTES = (5, 7)

# Cap on a term's count per text, so that one repeated line cannot dominate the score.
_MAX_TERM_COUNT = 3

# Thresholds for lexicon terms: the minimum ratio of toxic to non-toxic frequency, and the critical
# value of the G statistic at p = 0.0001.
_MIN_RATE_RATIO, _SIGNIFICANT = 10.0, 15.1

_UNTRAINED_LOG_ODDS = -3.0
_COUNT_CHUNK_BYTES = 4 * 1024**2

# Per-term aggregates: total occurrences, occurrences in toxic texts, and number of toxic texts.
_COUNT_COLUMNS = ("seen", "toxic", "toxic_texts")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted character model, a lexicon of term hashes, and a linear model over those terms."""

    character_costs: np.ndarray
    lexicon: np.ndarray
    scorer: LinearModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 50_000,
    max_terms: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on those with 0/1 ``labels``.

    The classifier uses at most ``max_terms`` terms and ``max_training_rows`` labelled texts,
    sampled by id hash. Duplicate texts are merged and their labels averaged. Rows with a null id
    or label are ignored. If there are no labelled rows, the model scores every text as non-toxic.
    """
    costs = fit_character_model(docs, text_column=text_column)
    raw_labels = labels.select(id_column, F.col(label_column).cast("int")).toDF(
        "id", "mark"
    )
    targets = raw_labels.dropna().groupBy("id").agg(F.avg("mark").alias("target"))
    sampled = targets.filter(uniform_hash("id") * targets.count() < max_training_rows)
    train_targets = F.broadcast(
        sampled.orderBy(uniform_hash("id")).limit(max_training_rows)
    )
    doc_texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    deduped = (
        doc_texts.join(train_targets, "id")
        .groupBy("text")
        .agg(F.avg("target").alias("target"))
    )
    deobfuscate_udf = _deobfuscated_text_udf(docs, costs, lambda texts: texts, "string")
    examples = materialize(
        deduped.select(deobfuscate_udf("text").alias("text"), "target")
    )

    lexicon = _select_terms(examples, max_terms)
    features_udf = chunked_text_udf(
        lambda texts: _extract_features(texts, lexicon).to_arrow(), FEATURES_SCHEMA
    )
    train_df = examples.select(
        uniform_hash("text").alias("draw"),
        features_udf("text").alias("features"),
        "target",
    )
    sample = bounded_sample(train_df, max_training_rows)
    release_materialized(examples)
    scorer = fit_logistic(
        sample,
        len(lexicon),
        bias=_UNTRAINED_LOG_ODDS,
        non_negative=True,
        rate=0.1,
        batch_rows=2048,
    )
    return ToxicityModel(costs, lexicon, scorer)


def deobfuscate_texts(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``restored_text``, the lowercased, deobfuscated text used as input to the scorer."""
    deobfuscate_udf = _deobfuscated_text_udf(
        docs, model.character_costs, lambda texts: texts, "string"
    )
    return docs.withColumn("restored_text", deobfuscate_udf(text_column))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` probability computed from the text column only.

    Requires no shuffle. Null and empty texts get the same score as a text with no lexicon terms,
    and long texts are not truncated. Rows are scored independently, so duplicates and nulls in
    other columns are preserved. Empty input gives an empty result. An existing ``toxicity`` column
    is overwritten.
    """
    return docs.withColumn("toxicity", _build_score_udf(docs, model)(text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows whose toxicity score is below ``threshold``, adding no columns."""
    return docs.filter(_build_score_udf(docs, model)(text_column) < threshold)


def _build_score_udf(docs: DataFrame, model: ToxicityModel) -> Callable[..., Column]:
    lexicon, scorer = model.lexicon, model.scorer

    def score(texts: pa.Array) -> np.ndarray:
        return scorer.probabilities(_extract_features(texts, lexicon))

    return _deobfuscated_text_udf(docs, model.character_costs, score, "double")


def _deobfuscated_text_udf(
    docs: DataFrame, costs: np.ndarray, func: Callable, return_type: str
) -> Callable[..., Column]:
    get_decoder = broadcast_per_worker(docs.sparkSession, costs, Decoder)
    return chunked_text_udf(
        lambda texts: func(get_decoder().restore(texts)), return_type
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term hash of every term occurrence."""
    words = Words(texts, ALPHANUMERIC)
    text_indices = [words.owner]
    term_hashes = [words.hashes()]
    for stem_length in _STEM_BYTES:
        long_enough = words.ends - words.starts >= stem_length
        text_indices.append(words.owner[long_enough])
        term_hashes.append(words.hashes(stem_length)[long_enough])
    return np.concatenate(text_indices), np.concatenate(term_hashes).view(np.int64)


def _term_frequencies(
    num_texts: int, text_indices: np.ndarray, term_indices: np.ndarray
) -> SparseFeatures:
    packed_keys = np.sort(text_indices << 32 | term_indices)
    starts, counts = find_runs(packed_keys)
    return SparseFeatures(
        num_texts,
        *np.divmod(packed_keys[starts], 2**32),
        np.minimum(counts, _MAX_TERM_COUNT),
    )


def _extract_features(texts: pa.Array, lexicon: np.ndarray) -> SparseFeatures:
    text_indices, term_hashes = _extract_terms(texts)
    term_indices = pc.index_in(term_hashes, pa.array(lexicon)).fill_null(-1).to_numpy()
    term_freqs = _term_frequencies(
        len(texts), text_indices[term_indices >= 0], term_indices[term_indices >= 0]
    )
    return term_freqs._replace(value=np.sqrt(term_freqs.value))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, _COUNT_CHUNK_BYTES):
        text_indices, term_hashes = _extract_terms(batch["text"])
        encoded = pa.array(term_hashes).dictionary_encode()
        term_freqs = _term_frequencies(
            len(batch), text_indices, encoded.indices.to_numpy()
        )
        target = batch["target"].to_numpy()[term_freqs.row]
        weight_arrays = (term_freqs.value, term_freqs.value * target, target)
        sums = (
            np.bincount(term_freqs.index, weights).astype(float)
            for weights in weight_arrays
        )
        yield pa.record_batch([encoded.dictionary, *sums], ["term", *_COUNT_COLUMNS])


def _select_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most significantly overrepresented in toxic texts, ranked by G statistic.

    A term must appear in more than one toxic text, however often a single text repeats it.
    """
    schema = ", ".join(["term bigint", *(f"{name} double" for name in _COUNT_COLUMNS)])
    by_term = examples.mapInArrow(_count_terms, schema).groupBy("term")
    total_count, toxic_count, toxic_text_count = map(F.col, _COUNT_COLUMNS)
    term_stats, base_rate = materialize_with(
        by_term.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)),
        F.try_divide(F.sum(toxic_count), F.sum(total_count)),
    )
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64)

    def g_component(observed: Column, expected_rate: float) -> Column:
        return F.coalesce(
            2 * observed * F.ln(observed / (total_count * expected_rate)), F.lit(0.0)
        )

    g_statistic = g_component(toxic_count, base_rate) + g_component(
        total_count - toxic_count, 1 - base_rate
    )
    is_overrepresented = (
        toxic_count * (1 - base_rate)
        >= _MIN_RATE_RATIO * (total_count - toxic_count) * base_rate
    )
    candidates = term_stats.filter(
        is_overrepresented & (g_statistic >= _SIGNIFICANT) & (toxic_text_count > 1)
    )
    lexicon = (
        candidates.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
    )
    release_materialized(term_stats)
    return lexicon.to_numpy()
