"""Mix sources to target weights using systematic sampling.

Each document has an expected copy count of ``target / source_size``. These are cumulatively summed
per source and shifted by one random offset, and a document is emitted once for each integer that
the running total crosses at its row (Madow, 1949). Its copy count is therefore its expectation
rounded down or up. Documents are ordered by size, so a source's word count deviates from its target
by at most the size of its longest document.

That error can still be significant for a small source, so an offset whose error exceeds a tolerance
is rejected and resampled (Fuller, 2009). A large source always accepts its first offset.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemill.llm.rows import (
    document_key,
    lookup_join,
    pack_rows,
    row_hash,
    unpack_rows,
)
from cratemill.operators.dedup import keep_first
from cratemill.operators.ranking import with_global_row_number, running_total
from cratemill.operators.skew import skew_join
from cratemill.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with,
)
from cratemill.sources.sizes import get_shuffle_partitions

# Adds a ``weight`` column to a DataFrame with one (``source``, ``source_size``) row per source.
Weighting = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so they do not depend on how the rows are partitioned.
_EXPECTED_COPIES_TYPE = "decimal(18, 12)"

# Offsets tried per source. If none is within the tolerance, the one with the least error is used.
_NUM_OFFSET_ATTEMPTS = 64

# Copies of a duplicated row are distributed across tasks in batches of this size.
COPIES_PER_LOT = 1000


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up sources by name. The key ``None`` matches a null source."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("weights may not be negative")
    weights_by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(F.lit(item) for pair in weights_by_name.items() for item in pair)
        )
        mapped_weight = weight_map.cast("map<string, double>")[
            F.col("source").cast("string")
        ]
        null_source_weight = F.when(
            F.col("source").isNull(), float(weights.get(None, default_weight))
        )
        return sources_df.withColumn(
            "weight",
            F.coalesce(null_source_weight, mapped_weight, F.lit(float(default_weight))),
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin in source name order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = with_global_row_number(
            sources_df, [F.asc_nulls_last("source")], "number"
        )
        weight = F.lit([float(w) for w in weights])[
            ((F.col("number") - 1) % len(weights)).cast("int")
        ]
        return numbered_df.withColumn("weight", weight).drop("number")

    return add_weights


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def compute_source_targets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column that allocates ``budget`` times the total word count by ``weight``.

    Each target is capped at ``max_epochs`` times its ``source_size``, and the excess is
    redistributed. Each iteration runs one aggregation and caps all sources over their limit.
    """
    limit = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = limit <= F.col("weight") * scale
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight")).cast("decimal(38, 18)")),
        ).first()
        next_scale = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources_df.withColumn(
                "target", F.least(limit, F.col("weight") * scale)
            )
        scale = next_scale


def plan_mix(
    docs_df: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    tolerance: float = 0.01,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute each document's ``copies`` for a mix of ``budget`` times the total word count.

    Returns one row per input row with ``key`` (whose ``id`` field is the document id), ``source``,
    ``size`` in words, ``source_size``, ``target`` and ``copies``. No text is shuffled, running
    totals are range-partitioned however large a source is, and the sources are never collected.

    ``tolerance`` is the relative error a source may have against its target before its offset is
    resampled. Resampling biases the inclusion probabilities in small sources; pass infinity to keep
    them exact.

    A null source is treated as a separate source. Null and empty texts have size 0, and a source
    without words gets no copies. Duplicate rows and rows with duplicate or null ids are sampled
    individually, so no number of them pulls a source off its target. Ties in size are broken by a
    hash with ``seed``, so reruns are deterministic. Long texts are never split. Empty input returns
    no rows.
    """
    if min(budget, tolerance) < 0 or max_epochs < 1:
        raise ValueError(
            "budget and tolerance may not be negative, nor max_epochs below 1"
        )
    doc_sizes_df = materialize(
        docs_df.select(
            _key(docs_df, id_column, text_column, source_column).alias("key"),
            word_count(F.col(text_column)).alias("size"),
            F.monotonically_increasing_id().alias("origin"),
        )
    )
    source_sizes_df = doc_sizes_df.groupBy("key.source").agg(
        F.sum("size").alias("source_size"), F.max("size").alias("longest")
    )
    targets_df = compute_source_targets(
        materialize(weighting(source_sizes_df)), budget, max_epochs
    )
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # Wrap the join key in a struct to make the join null-safe.
    rates_df = targets_df.select(
        F.struct("source").alias("stratum"),
        "source",
        "source_size",
        "longest",
        "target",
        sampling_rate.cast(_EXPECTED_COPIES_TYPE).alias("expected"),
    )
    hashed_df = doc_sizes_df.withColumns(
        {
            "stratum": F.struct("key.source"),
            "draw": F.xxhash64(F.lit(seed), "key.id", "key.content", "key.source"),
        }
    )
    expected_df = skew_join(hashed_df, rates_df, "stratum")
    order_by = ["size", "draw", "key", "origin"]
    cumulative_df = running_total(
        expected_df, ["source"], order_by, "expected", "total"
    )
    release_materialized(doc_sizes_df)

    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source", "attempt"), F.lit(10**12)) / 10**12
    )
    shifted_total = F.col("total").cast("decimal(30, 12)") + offset.cast(
        _EXPECTED_COPIES_TYPE
    )
    copies = (F.floor(shifted_total) - F.floor(shifted_total - F.col("expected"))).cast(
        "int"
    )
    best_attempts_df = _select_best_attempts(cumulative_df, copies, tolerance)
    plan_df = skew_join(cumulative_df, best_attempts_df, "stratum", "left").fillna(
        0, "attempt"
    )
    return plan_df.select(
        "key", "source", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs_df: DataFrame,
    weighting: Weighting,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    **options: float,
) -> DataFrame:
    """Replicate each row of ``docs_df`` by the copy count that ``plan_mix`` assigns it.

    ``options`` are forwarded to ``plan_mix``. Extra columns of any name pass through.
    """
    column_args = {
        "id_column": id_column,
        "text_column": text_column,
        "source_column": source_column,
    }
    plan_df = plan_mix(docs_df, weighting, **column_args, **options)
    totals_df = plan_df.groupBy("key").agg(
        F.expr("sum(copies) copies"), F.expr("count(*) > 1 repeated")
    )
    sampled_keys_df, num_duplicate_keys = materialize_with(
        totals_df.filter("copies > 0"), F.count_if("repeated")
    )
    sampled_df = lookup_join(
        pack_rows(docs_df, key=_key(docs_df, **column_args)),
        sampled_keys_df,
        "inner",
        keys_like=plan_df,
    )
    batches_df = sampled_df.filter("NOT repeated").select("row", "copies")
    if num_duplicate_keys:
        batches_df = batches_df.union(
            _distribute_copies(
                keep_first(sampled_df.filter("repeated"), ["key"], ["copies"])
            )
        )
    return unpack_rows(
        batches_df.select("row", F.explode(F.sequence(F.lit(1), "copies")))
    )


def _select_best_attempts(
    cumulative_df: DataFrame, copies: Column, tolerance: float
) -> DataFrame:
    """Select each source's first ``attempt`` within ``tolerance``, or else its closest one.

    Sources whose error cannot exceed the tolerance are omitted.
    """
    max_error = F.col("target") * tolerance
    attempts = F.explode(F.sequence(F.lit(0), F.lit(_NUM_OFFSET_ATTEMPTS - 1)))
    attempts_df = cumulative_df.filter(F.col("longest") > max_error).withColumn(
        "attempt", attempts
    )
    totals_df = attempts_df.groupBy("stratum", "target", "attempt").agg(
        F.sum(F.col("size") * copies).alias("words")
    )
    clamped_error = F.greatest(F.abs(F.col("words") - F.col("target")), max_error)
    best_attempt = F.min_by("attempt", F.struct(clamped_error, "attempt"))
    return materialize(totals_df.groupBy("stratum").agg(best_attempt.alias("attempt")))


def _distribute_copies(sampled_df: DataFrame) -> DataFrame:
    """Split each row's ``copies`` into batches across tasks, as one row may dominate the mix."""
    remaining = F.explode(F.sequence("copies", F.lit(1), F.lit(-COPIES_PER_LOT)))
    batches_df = sampled_df.withColumn("left", remaining).repartition(
        get_shuffle_partitions(sampled_df), "key", "left"
    )
    return batches_df.select(
        "row", F.least("left", F.lit(COPIES_PER_LOT)).alias("copies")
    )


def _key(
    docs_df: DataFrame, id_column: str, text_column: str, source_column: str
) -> Column:
    """Build a key that is shared only by rows that are equal in every column."""
    key = document_key(id_column, text_column).withField("source", F.col(source_column))
    return key.withField("rest", row_hash(docs_df.drop(text_column)))
