"""Pairwise-complete correlations: each pair of columns uses the rows where both are non-null.

Rows are grouped by *null pattern*, i.e. by which measures are non-null. Within a pattern, all pairs
share the same rows, so one wide aggregation covers them all without duplicating rows per pair. Each
pair's statistics are then pooled over the few patterns containing it (Chan, Golub and LeVeque, 1979).
"""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratemill.schemas import MEASURES
from cratemill.sources.literals import create_small_dataframe
from cratemill.sources.scratch import materialize

_MEASURE_NAMES = sorted(MEASURES)
_MEASURE_PAIRS = list(combinations(_MEASURE_NAMES, 2))
_PAIR_COLUMNS = ["measure_a", "measure_b"]


def compute_measure_correlations(songs: DataFrame) -> DataFrame:
    """Compute Pearson's ``r`` for each pair of measures, over the ``n`` songs that have both.

    ``r`` is null if either measure is constant over those songs. ``songs`` is scanned twice.
    """
    stack_args = ", ".join(
        f"'{a}', '{b}', of_{a}, of_{b}, {a}_{a}, {b}_{b}, {a}_{b}"
        for a, b in _MEASURE_PAIRS
    )
    stack_sql = f"stack({len(_MEASURE_PAIRS)}, {stack_args}) AS (measure_a, measure_b, a, b, aa, bb, ab)"
    partials = (
        _aggregate_by_null_pattern(songs)
        .selectExpr("n", stack_sql)
        .filter("a.mean + b.mean IS NOT NULL")
    )
    pair_window = Window.partitionBy(*_PAIR_COLUMNS)
    for side in "ab":
        pooled_mean = F.expr(f"sum(n * {side}.mean)").over(pair_window) / F.sum(
            "n"
        ).over(pair_window)
        partials = partials.withColumn(
            f"shift_{side}", F.col(f"{side}.mean") - pooled_mean
        )
    pooled = partials.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("n").alias("n"),
        F.expr("min(a.low) < max(a.high) AND min(b.low) < max(b.high) AS both_vary"),
        *(
            F.expr(f"sum({x}{y} + n * shift_{x} * shift_{y}) {x}{y}")
            for x, y in ("aa", "bb", "ab")
        ),
    )
    all_pairs = create_small_dataframe(
        songs.sparkSession, "measure_a string, measure_b string", _MEASURE_PAIRS
    )
    return all_pairs.join(pooled, _PAIR_COLUMNS, "left").selectExpr(
        *_PAIR_COLUMNS,
        "coalesce(n, 0) AS n",
        "if(both_vary, try_divide(ab, sqrt(aa) * sqrt(bb)), NULL) r",
    )


def _aggregate_by_null_pattern(songs: DataFrame) -> DataFrame:
    """Compute count ``n``, statistics ``of_<measure>`` and co-moments ``<a>_<b>`` per null pattern."""
    bitmask_sql = " + ".join(
        f"if({m} IS NULL, 0, {2**bit})" for bit, m in enumerate(_MEASURE_NAMES)
    )
    measures = songs.selectExpr(
        f"{bitmask_sql} AS pattern", *(f"double({m}) AS {m}" for m in _MEASURE_NAMES)
    )
    stat_exprs = (
        F.expr(f"(avg({m}) mean, min({m}) low, max({m}) high) AS of_{m}")
        for m in _MEASURE_NAMES
    )
    # Safe to broadcast: ten measures have at most 2**10 null patterns.
    pattern_stats = F.broadcast(
        materialize(
            measures.groupBy("pattern").agg(F.count("*").alias("n"), *stat_exprs)
        )
    )
    centred = measures.join(pattern_stats, "pattern").selectExpr(
        "pattern", *(f"coalesce({m} - of_{m}.mean, 0D) AS {m}" for m in _MEASURE_NAMES)
    )
    comoments = (
        F.expr(f"sum({a} * {b}) {a}_{b}")
        for a, b in combinations_with_replacement(_MEASURE_NAMES, 2)
    )
    return centred.groupBy("pattern").agg(*comoments).join(pattern_stats, "pattern")
