"""Euclidean k-nearest-neighbour search over points with an ``id`` and a ``vector``.

Spark partitions the points into blocks of bounded size, and NumPy selects the nearest within each
block. Tasks emit only those candidates, so the full cross join is never materialized. Results have
the columns ``id``, ``place`` (the rank), ``neighbour`` and ``distance``, and exclude self-matches.
"""

import logging
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cratemill.operators.dedup import top_n_per_key
from cratemill.operators.skew import skew_join
from cratemill.operators.vector_blocks import (
    compute_curve_boundaries,
    find_nearest_neighbours,
    assign_curve_positions,
    find_probe_neighbours,
    search_curve_segments,
)
from cratemill.sources.scratch import materialize, materialize_with_count
from cratemill.sources.workspace import run_concurrently

log = logging.getLogger(__name__)

# Number of points compared pairwise in one block.
BLOCK_POINTS = 1024

# Number of blocks in the curve segment that one task searches: 20 MB with ten measures.
_BLOCKS_PER_STRETCH = 256

# Number of points searched exactly to measure the recall of the approximate search.
_NUM_RECALL_PROBES = 500

# Number of curve positions sampled per task to choose the partition boundaries.
_POSITIONS_PER_TASK = 200

_INITIAL_CURVES = 3
_MAX_CURVES = 200


def exact_neighbours(
    queries: DataFrame, points: DataFrame, count: int, decimals: int | None = None
) -> DataFrame:
    """Return the ``count`` nearest points to each query, breaking ties by the smaller id.

    Every query block is compared with every point block, so one side should be small (e.g. genres).
    If ``decimals`` is set, distances are compared at that precision.
    """
    num_query_blocks, num_point_blocks = (
        max(1, math.ceil(df.count() / BLOCK_POINTS)) for df in (queries, points)
    )
    tiles = _replicate_to_tiles(
        queries, "query_block", num_query_blocks, "point_block", num_point_blocks
    ).cogroup(
        _replicate_to_tiles(
            points, "point_block", num_point_blocks, "query_block", num_query_blocks
        )
    )
    id_type = points.schema["id"].dataType.simpleString()
    candidates = tiles.applyInArrow(
        lambda query_block, point_block: find_nearest_neighbours(
            query_block, point_block, count + 1, decimals
        ),
        f"id {id_type}, neighbour {id_type}, distance double",
    )
    without_self = candidates.filter("id != neighbour")
    ranked = top_n_per_key(
        without_self, ["id"], ["distance", "neighbour"], count, "place"
    )
    return ranked.select("id", "place", "neighbour", "distance")


def approximate_neighbours(
    points: DataFrame, count: int, recall: float = 0.95
) -> DataFrame:
    """Return ``count`` approximate nearest neighbours per point, at the target ``recall``.

    Several randomly rotated Z-order curves are split into segments, and a task searches each
    segment using several different groupings into blocks. Each curve shuffles all points once, so
    the search uses long segments and few curves. The cost per curve is linear in the number of
    points regardless of their density: a million identical vectors are just a thousand full blocks.
    Curves are added until the recall, measured against an exact search on a sample, is reached.
    """
    indexed, total = materialize_with_count(
        points.selectExpr("id AS name", "monotonically_increasing_id() AS id", "vector")
    )
    vectors, num_curves = indexed.drop("name"), _INITIAL_CURVES
    probes = indexed.orderBy(F.xxhash64("name")).limit(_NUM_RECALL_PROBES).drop("name")
    radii, candidates = run_concurrently(
        points.sparkSession,
        lambda: _exact_knn_radii(probes.toArrow(), vectors, count),
        lambda: _search_curves(vectors, total, count, range(num_curves)),
    )
    while (measured_recall := _measure_recall(candidates, radii, count)) < recall:
        # Each curve finds roughly the same fraction of the neighbours that are still missing.
        required_curves = (
            math.ceil(
                num_curves
                * math.log(1 - recall)
                / math.log(1 - max(measured_recall, 0.5))
            )
            + 1
        )
        if required_curves > _MAX_CURVES:
            raise RuntimeError(
                f"a recall of {recall} is out of reach; it stands at {measured_recall}"
            )
        candidates = candidates.union(
            _search_curves(vectors, total, count, range(num_curves, required_curves))
        )
        num_curves = required_curves
    log.info("measured a recall of %.3f with %d curves", measured_recall, num_curves)

    neighbour_lists = _merge_candidates(candidates, count).join(
        indexed.selectExpr("id", "name AS own_name"), "id"
    )
    exploded = neighbour_lists.selectExpr("own_name", "posexplode(nearest)").select(
        "own_name", "pos", "col.*"
    )
    id_lookup = indexed.selectExpr("id AS neighbour", "name")
    neighbour_keys = candidates.selectExpr("explode(neighbour) AS neighbour")
    return skew_join(
        exploded, id_lookup, "neighbour", keys_like=neighbour_keys
    ).selectExpr("own_name AS id", "pos + 1 AS place", "name AS neighbour", "distance")


def _replicate_to_tiles(
    df: DataFrame,
    block_column: str,
    num_blocks: int,
    other_column: str,
    num_other_blocks: int,
) -> GroupedData:
    """Hash rows into ``num_blocks`` blocks and replicate each row per block of the other side."""
    block_sql = f"pmod(hash(id), {num_blocks}) AS {block_column}"
    replicate_sql = f"explode(sequence(0, {num_other_blocks - 1})) AS {other_column}"
    return df.selectExpr("id", "vector", block_sql, replicate_sql).groupBy(
        "query_block", "point_block"
    )


def _exact_knn_radii(probes: pa.Table, points: DataFrame, count: int) -> DataFrame:
    """Return the ``radius`` that contains the ``count`` nearest neighbours of each probe point.

    The probes are shipped to the tasks of a single scan, and each task emits a few rows per probe.
    """
    nearest = points.mapInArrow(
        lambda batches: find_probe_neighbours(
            batches, probes, count + 1, 4 * BLOCK_POINTS
        ),
        "id long, neighbour long, distance double",
    )
    ranked = top_n_per_key(nearest, ["id"], ["distance"], count + 1, "place")
    return materialize(ranked.groupBy("id").agg(F.max("distance").alias("radius")))


def _search_curves(
    points: DataFrame, total: int, count: int, curves: Sequence[int]
) -> DataFrame:
    """Return ``neighbour`` and ``distance`` arrays per point and curve, from within its segment."""
    block_size = max(BLOCK_POINTS, 2 * count + 2)
    segment_size = _BLOCKS_PER_STRETCH * block_size
    # Each task processes one segment, in any row order. Segments shrink only to use every core.
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    min_segments_per_curve = min(num_cores // len(curves), total // (4 * block_size))
    num_partitions = len(curves) * max(
        1, min_segments_per_curve, math.ceil(total / segment_size)
    )
    # Spark's range partitioning would compute all curve positions twice, once just to sample them.
    sample_fraction = min(
        1.0, _POSITIONS_PER_TASK * num_partitions / max(1, total * len(curves))
    )
    boundaries = compute_curve_boundaries(
        points.sample(sample_fraction, seed=0).toArrow(), curves, num_partitions
    )
    with_positions = points.mapInArrow(
        lambda batches: assign_curve_positions(batches, curves, boundaries),
        "id long, vector array<double>, place binary, part int",
    )
    segments = with_positions.drop("place").repartitionById(num_partitions, "part")
    candidates = segments.mapInArrow(
        lambda batches: search_curve_segments(
            batches, segment_size, block_size, count, curves[0]
        ),
        "id long, neighbour array<long>, distance array<double>",
    )
    return materialize(candidates)


def _merge_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Merge each point's per-curve candidates into its ``count`` distinct ``nearest`` points."""
    # A point's lists come from different tasks, so map-side aggregation would only add a sort.
    by_point = candidates.repartition("id").groupBy("id")
    collected = by_point.agg(F.expr("collect_list((neighbour, distance)) AS lists"))
    flattened = collected.selectExpr(
        "id", "flatten(lists.neighbour) ids", "flatten(lists.distance) spans"
    )
    dedup_sql = """transform(array_distinct(ids),
        one -> struct(element_at(spans, int(array_position(ids, one))) distance, one neighbour))"""
    return flattened.selectExpr(
        "id", f"slice(sort_array({dedup_sql}), 1, {count}) AS nearest"
    )


def _measure_recall(candidates: DataFrame, radii: DataFrame, count: int) -> float:
    neighbour_lists = _merge_candidates(
        candidates.join(radii, "id", "left_semi"), count
    ).join(radii, "id")
    neighbours = neighbour_lists.selectExpr("radius", "inline(nearest)")
    return neighbours.selectExpr(
        "coalesce(avg(double(distance <= radius + 1e-9)), 1D)"
    ).first()[0]
