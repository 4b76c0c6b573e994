"""Exact summary statistics for groups of any size.

Spark's ``percentile`` holds a whole group in one task, and exact quantiles of salted subgroups
cannot be merged. Groups are therefore counted first, then take one of two equivalent paths:

* A small group, such as nearly every album, is collected and sorted in memory.
* A large group, such as a popular genre, is never collected into one task. The first pass builds
  a coarse histogram to find the few buckets that contain the target ranks. The second pass counts
  the distinct values in those buckets only, and a distributed running total selects the quantiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratemill.operators.moments import (
    stddev_from_moments,
    unpivot_measures,
    compute_partial_moments,
    merge_moments,
)
from cratemill.operators.ranking import running_total
from cratemill.operators.skew import skew_join
from cratemill.schemas import MEASURES
from cratemill.sources.scratch import materialize, materialize_with_count
from cratemill.sources.sizes import inputs_fit_broadcast

QUARTILES = (0, 25, 50, 75, 100)

# Maximum rows per group that a task sorts in memory. This is a few megabytes, and Spark buffers
# at most 128 groups before it spills.
MAX_SORTED_GROUP = 25_000

# Monotonic in the value. Each bucket spans about 1.6% of its values' magnitude, at any scale.
_LOG_BUCKET_EXPR = (
    "if(value = 0, 0, int(signum(value)) * (int(floor(ln(abs(value)) * 64)) + 65536))"
)


@dataclass(frozen=True)
class _ProfileSpec:
    keys: Sequence[str]
    measures: Sequence[str]
    percentiles: Sequence[int]
    population: bool
    weighted: bool


def compute_profile(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    *,
    percentiles: Sequence[int] = QUARTILES,
    population: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with ``keys``, the row count ``n`` and each measure's statistics.

    The statistics are ``<measure>_avg``, ``<measure>_std`` (sample, unless ``population`` is set)
    and ``<measure>_<percentile>``, linearly interpolated between ranks. Nulls are ignored.
    ``weight`` optionally gives each row a positive integer frequency weight.

    ``df`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    spec = _ProfileSpec(keys, measures, percentiles, population, weighted=bool(weight))
    rows = df.selectExpr(*keys, f"bigint({weight or 1}) AS weight", *measures)
    group_sizes = rows.groupBy(*keys).agg(F.sum("weight").alias("n"))
    large_groups, num_large_groups = materialize_with_count(
        group_sizes.filter(F.col("n") > MAX_SORTED_GROUP).select(
            F.struct(*keys).alias("_key"),
            F.monotonically_increasing_id().alias("_group"),
            "n",
        )
    )
    if num_large_groups == 0:
        return _expand_statistics(_summarize_small_groups(rows, spec), spec)

    keyed = rows.withColumn("_key", F.struct(*keys))
    with_group_id = skew_join(keyed, large_groups.drop("n"), "_key", "left")
    small_stats = _summarize_small_groups(with_group_id.filter("_group IS NULL"), spec)
    stats_by_id = _summarize_large_groups(
        with_group_id.filter("_group IS NOT NULL"), spec
    )
    large_stats = large_groups.select("_key.*", "n", "_group").join(
        stats_by_id, "_group", "left"
    )
    return _expand_statistics(small_stats.unionByName(large_stats.drop("_group")), spec)


def get_statistic_columns(
    measures: Sequence[str] = MEASURES, percentiles: Sequence[int] = QUARTILES
) -> list[str]:
    """Return the names of the profile columns that follow the keys and row count."""
    suffixes = ("avg", "std", *percentiles)
    return [f"{measure}_{suffix}" for measure in measures for suffix in suffixes]


def by_measure(
    profiles: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Unpivot to one row per group and ``measure``, with ``avg``, ``std`` and ``p0`` to ``p100``."""
    aliases = {"avg": "avg", "std": "std", **{p: f"p{p}" for p in QUARTILES}}
    count_cols = ["n"] if "n" in profiles.columns else []

    def struct_sql(measure: str) -> str:
        stat_exprs = [
            f"{measure}_{suffix} AS {alias}" for suffix, alias in aliases.items()
        ]
        return f"struct('{measure}' AS measure, {', '.join(count_cols + stat_exprs)})"

    return profiles.selectExpr(
        *keys, f"inline(array({', '.join(map(struct_sql, measures))}))"
    )


def _percentile_rank_sql(percentile: int, count: str) -> str:
    """Build SQL for a percentile's 0-based, possibly fractional rank among ``count`` values."""
    return f"({percentile / 100}D * ({count} - 1))"


def _interpolate_sql(lower: str, upper: str, rank: str) -> str:
    return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"


def _expand_statistics(summaries: DataFrame, spec: _ProfileSpec) -> DataFrame:
    """Expand each group's ``statistics`` array into named columns."""
    names = get_statistic_columns(spec.measures, spec.percentiles)
    columns = (f"get(statistics, {i}) AS {name}" for i, name in enumerate(names))
    return summaries.selectExpr(*spec.keys, "n", *columns)


def _summarize_small_groups(rows: DataFrame, spec: _ProfileSpec) -> DataFrame:
    # Repartition first: a map-side collect_list shuffles every value anyway, and adds buffer
    # overhead for groups scattered across partitions.
    if not inputs_fit_broadcast(rows):
        rows = rows.repartition(*spec.keys)
    if spec.weighted:
        rows = rows.selectExpr("*", "explode(array_repeat(true, int(weight)))")
    stddev_func = "stddev_pop" if spec.population else "stddev_samp"
    aggregates_sql = ", ".join(
        f"struct(avg({m}) AS mean, {stddev_func}({m}) AS std,"
        f" sort_array(collect_list(double({m}))) AS sorted)"
        for m in spec.measures
    )

    def quantile_sql(percentile: int) -> str:
        rank = _percentile_rank_sql(percentile, "size(m.sorted)")
        lower, upper = (
            f"get(m.sorted, int({rounding}{rank}))" for rounding in ("floor", "ceil")
        )
        return _interpolate_sql(lower, upper, rank)

    # Floating-point error from merging partial aggregates can give constant values a nonzero stddev.
    stddev_sql = "m.std * int(get(m.sorted, 0) < get(m.sorted, size(m.sorted) - 1))"
    stats_sql = ", ".join(["m.mean", stddev_sql, *map(quantile_sql, spec.percentiles)])
    return rows.groupBy(*spec.keys).agg(
        F.count("*").alias("n"),
        F.expr(
            f"flatten(transform(array({aggregates_sql}), m -> array({stats_sql}))) AS statistics"
        ),
    )


def _summarize_large_groups(rows: DataFrame, spec: _ProfileSpec) -> DataFrame:
    series_keys = ["_group", "measure"]
    values = (
        unpivot_measures(rows, ["_group", "weight"], spec.measures)
        .filter("value IS NOT NULL")
        .withColumn("band", F.expr(_LOG_BUCKET_EXPR))
    )
    partial_moments = materialize(
        compute_partial_moments(values, [*series_keys, "band"])
    )
    quantiles = _select_quantiles(
        values, partial_moments, series_keys, spec.percentiles
    )
    summary = F.concat(
        F.array("mean", stddev_from_moments(population=spec.population)), "quantiles"
    )
    per_group = (
        merge_moments(partial_moments, series_keys)
        .join(quantiles, series_keys)
        .groupBy("_group")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("measure", summary))).alias(
                "found"
            )
        )
    )
    null_stats = f"array_repeat(double(NULL), {2 + len(spec.percentiles)})"
    measure_indexes = f"sequence(0, {len(spec.measures) - 1})"
    ordered_stats = f"transform({measure_indexes}, i -> coalesce(try_element_at(found, i), {null_stats}))"
    return per_group.selectExpr("_group", f"flatten({ordered_stats}) AS statistics")


def _select_quantiles(
    values: DataFrame,
    partial_moments: DataFrame,
    series_keys: list[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute each series' exact ``quantiles`` from the bucket counts in ``partial_moments``."""
    bucket_keys = [*series_keys, "band"]
    ranks = [_percentile_rank_sql(percentile, "total") for percentile in percentiles]
    series_window = Window.partitionBy(*series_keys)
    buckets = (
        partial_moments.groupBy(*bucket_keys)
        .agg(F.sum("n").alias("n"))
        .withColumn("total", F.sum("n").over(series_window))
        .withColumn(
            "start", F.sum("n").over(series_window.orderBy("band")) - F.col("n")
        )
    )
    contains_target_rank = " OR ".join(
        f"(start <= ceil{r} AND floor{r} < start + n)" for r in ranks
    )
    target_buckets = materialize(buckets.filter(contains_target_rank).drop("n"))

    value_counts = (
        skew_join(values, target_buckets, bucket_keys)
        .groupBy(*bucket_keys, "total", "start", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    cumulative_counts = running_total(
        value_counts, bucket_keys, ["value"], "weight", "reached"
    )
    quantiles_sql = ", ".join(
        _interpolate_sql(
            f"min(if(start + reached > floor{rank}, value, NULL))",
            f"min(if(start + reached > ceil{rank}, value, NULL))",
            rank,
        )
        for rank in ranks
    )
    return cumulative_counts.groupBy(*series_keys, "total").agg(
        F.expr(f"array({quantiles_sql}) AS quantiles")
    )
