"""Graph algorithms on DataFrames of directed edges from ``src`` to ``dst``.

Each iteration runs a few joins and materializes the result, so query plans stay short and a lost
executor costs at most one iteration. Messages are pre-aggregated before each shuffle, and joins on
a node handle skew from hubs. Loops run to convergence and raise if ``max_steps`` is exceeded.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemill.operators.skew import IterativeSkewJoin, skew_join
from cratemill.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_count,
    materialize_with,
)
from cratemill.sources.sizes import get_shuffle_partitions

# Breadth-first search prunes the edges into visited nodes after this many layers.
_LAYERS_BETWEEN_PRUNING = 5

# Path doubling may produce up to this many rows even if the graph itself has fewer edges.
_PATHS_ALWAYS_AFFORDABLE = 1_000_000

# Spark does not coalesce the partitions of a cached table, so use fewer for small graphs.
_NODES_PER_TASK = 10_000


class IterationLimitError(RuntimeError):
    """Raised when an algorithm reaches its iteration limit before the result is complete."""


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def shortest_path_lengths(
    edges: DataFrame, source_nodes: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """Return each ``node`` reachable from ``source_nodes`` with its shortest distance in ``hops``.

    The breadth-first search prunes the edge table periodically, so a long tail of small frontiers
    does not rescan the whole graph. Once only sparse chains remain, path doubling lets each
    iteration cover more hops.
    """
    paths, edge_count = materialize_with_count(
        edges.selectExpr("src", "dst", "1 AS length")
    )
    frontier = materialize(source_nodes.distinct().selectExpr("node", "0 AS hops"))
    layers, recent_layers = [frontier], [frontier]
    min_hops = F.expr("min(hops + length) AS hops")
    with closing(IterativeSkewJoin("src")) as join:
        for _ in _bounded_steps(max_steps, "search"):
            expanded = join(paths, frontier.withColumnRenamed("node", "src"))
            reached = expanded.groupBy(F.col("dst").alias("node")).agg(min_hops)
            frontier, frontier_size = materialize_with_count(
                reached.join(_union_all(recent_layers), "node", "left_anti")
            )
            if frontier_size == 0:
                return _union_all(layers)
            layers.append(frontier)
            recent_layers.append(frontier)
            if len(recent_layers) > _LAYERS_BETWEEN_PRUNING:
                visited = _union_all(recent_layers).selectExpr("node AS dst")
                remaining = materialize(skew_join(paths, visited, "dst", "left_anti"))
                release_materialized(paths)
                paths, recent_layers = _double_path_lengths(remaining, edge_count), [
                    frontier
                ]


def propagate_seed_labels(
    edges: DataFrame, labels: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """Assign each ``node`` the most frequent ``label`` of its neighbours one hop closer to a seed.

    ``labels`` may hold several labels per seed node. ``edges`` must be distinct and point to
    unlabelled nodes. Ties go to the smallest label. Returns the newly labelled nodes with their
    ``hops``.

    A node is resolved once all its predecessors are. A node with a single predecessor always
    inherits its label, so its dependents are redirected to that predecessor (pointer jumping).
    Each iteration therefore halves the length of a chain.
    """
    edges = materialize(edges)
    hops = materialize(shortest_path_lengths(edges, labels.select("node"), max_steps))
    with_src_hops = skew_join(edges, hops.toDF("src", "nearer"), "src")
    with_hops = skew_join(
        with_src_hops, hops.toDF("dst", "hops"), "dst", keys_like=edges
    )
    predecessors = with_hops.filter("hops = nearer + 1").selectExpr(
        "dst AS node", "hops", "src"
    )
    votes = skew_join(
        predecessors, labels.toDF("src", "label"), "src", "left", keys_like=edges
    )
    resolved = []
    for _ in _bounded_steps(max_steps, "vote"):
        votes = materialize(votes)
        vote_counts = votes.groupBy("node", "hops", "label").agg(
            F.count("*").alias("votes"),
            F.min("src").alias("low"),
            F.max("src").alias("high"),
        )
        results = vote_counts.groupBy("node", "hops").agg(
            F.expr(
                "if(count(label) = count(*), min_by(label, (-votes, label)), NULL) AS label"
            ),
            F.expr(
                "if(count(label) = 0 AND min(low) = max(high), min(low), node) AS stand_in"
            ),
        )
        results, unresolved_count = materialize_with(
            results, F.expr("count_if(label IS NULL)")
        )
        resolved.append(
            results.filter("label IS NOT NULL").select("node", "label", "hops")
        )
        if unresolved_count == 0:
            return _union_all(resolved)
        pending_votes = skew_join(
            votes, resolved[-1].select("node"), "node", "left_anti"
        )
        new_labels = resolved[-1].selectExpr("node AS stand_in", "label AS chosen")
        updates = skew_join(
            results.selectExpr("node AS src", "stand_in"),
            new_labels,
            "stand_in",
            "left",
        )
        votes = skew_join(
            pending_votes, updates, "src", "left", keys_like=votes
        ).selectExpr(
            "node",
            "hops",
            "coalesce(stand_in, src) AS src",
            "coalesce(label, chosen) AS label",
        )


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """Add a ``label`` column to ``nodes`` that identifies each node's connected component.

    Uses randomized contraction: each iteration rehashes the node priorities and merges every node
    into its highest-priority neighbour. The graph shrinks by a constant fraction in expectation
    regardless of its shape, so even long chains take a logarithmic number of iterations
    (Bögeholz, Brand and Todor, ICDE 2020).
    """
    edges, parent_maps = materialize(edges), []
    for step in _bounded_steps(max_steps, "grouping"):
        candidates = symmetrize_edges(edges).selectExpr(
            "src AS node", "explode(array(src, dst)) AS offer"
        )
        parent = F.expr(f"min_by(offer, xxhash64({step}, offer)) AS parent")
        parent_maps.append(materialize(candidates.groupBy("node").agg(parent)))
        contracted = _relabel(
            _relabel(edges, "src", parent_maps[-1], edges),
            "dst",
            parent_maps[-1],
            edges,
        )
        pairs = contracted.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        previous_edges = edges
        edges, edge_count = materialize_with_count(
            pairs.filter("src != dst").distinct()
        )
        release_materialized(previous_edges)
        if edge_count == 0:
            break

    # Compose the mappings in reverse, starting from the smallest, so each is joined only once.
    labels = parent_maps.pop()
    while parent_maps:
        parent_map = parent_maps.pop()
        labels = _relabel(parent_map, "parent", labels, parent_map)
    labelled = nodes.join(labels, "node", "left")
    return labelled.selectExpr(*nodes.columns, "coalesce(parent, node) AS label")


def shared_neighbours(undirected_edges: DataFrame) -> DataFrame:
    """Count the ``shared_neighbours`` of each edge ``src`` < ``dst``, omitting edges with none.

    Each triangle is enumerated once, from its lowest-degree node (Schank and Wagner, 2005). An
    adjacency list holds only neighbours of equal or higher degree, so even a hub's list has at most
    sqrt(2 * edge count) entries. ``undirected_edges`` must be distinct and is read multiple times.
    """
    degrees = materialize(symmetrize_edges(undirected_edges).groupBy("src").count())
    with_degrees = undirected_edges
    for endpoint in ("src", "dst"):
        with_degrees = skew_join(
            with_degrees,
            degrees.toDF(endpoint, f"{endpoint}_links"),
            endpoint,
            keys_like=undirected_edges,
        )
    is_ascending = "src_links <= dst_links"
    oriented_edges = materialize(
        with_degrees.selectExpr(
            f"if({is_ascending}, src, dst) AS src",
            f"if({is_ascending}, dst, src) AS dst",
        )
    )
    adjacency = materialize(
        oriented_edges.groupBy("src").agg(F.collect_list("dst").alias("above"))
    )
    exploded = adjacency.selectExpr(
        "src", "explode(above) AS dst", "above AS candidates"
    )
    triangles = skew_join(
        exploded, adjacency.toDF("dst", "above"), "dst", keys_like=oriented_edges
    ).selectExpr("src", "dst", "explode(array_intersect(candidates, above)) AS top")
    triangle_edges = triangles.selectExpr(
        "stack(3, src, dst, src, top, dst, top) AS (one, other)"
    )
    endpoints = F.least("one", "other").alias("src"), F.greatest("one", "other").alias(
        "dst"
    )
    return triangle_edges.groupBy(*endpoints).agg(
        F.count("*").alias("shared_neighbours")
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes``, redistributing dangling nodes' scores uniformly.

    ``edges`` must be distinct, and each node's adjacency list must fit in one row. Edges are
    shuffled once; each iteration shuffles only one value per node and the partial message sums.
    """
    node_count = nodes.count()
    if node_count == 0 or iterations == 0:
        return nodes.withColumn("score", F.lit(1 / max(node_count, 1)))
    num_partitions = min(
        get_shuffle_partitions(nodes), math.ceil(node_count / _NODES_PER_TASK)
    )
    by_source = edges.withColumnRenamed("src", "node").repartition(
        num_partitions, "node"
    )
    targets_by_node = by_source.groupBy("node").agg(
        F.expr("collect_list(dst) AS targets")
    )
    adjacency = targets_by_node.sortWithinPartitions("node").persist()
    senders = adjacency
    inflow = None
    score_sql = f"{1 / node_count!r}D"
    try:
        for _ in range(iterations):
            contributions = senders.selectExpr(
                "targets", f"{score_sql} / size(targets) AS share"
            )
            messages = contributions.select(F.explode("targets").alias("node"), "share")
            received, previous_inflow = (
                messages.groupBy("node").agg(F.expr("sum(share) AS inflow")),
                inflow,
            )
            inflow, total_inflow = materialize_with(
                received, F.expr("coalesce(sum(inflow), 0D)")
            )
            if previous_inflow is not None:
                release_materialized(previous_inflow)
            # Spread the score from teleportation and dangling nodes uniformly over all nodes.
            base_score = (1 - damping * total_inflow) / node_count
            score_sql = f"({base_score!r}D + {damping!r}D * coalesce(inflow, 0D))"
            senders = adjacency.join(inflow, "node", "left")
    finally:
        adjacency.unpersist()
    return nodes.join(inflow, "node", "left").selectExpr(
        *nodes.columns, f"{score_sql} AS score"
    )


def propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float = 0.01,
    max_steps: int | None = None,
) -> DataFrame:
    """Add a community ``label`` to ``nodes`` using label propagation (Raghavan et al., 2007).

    In each iteration, nodes adopt the label with the most votes among their neighbours, until the
    fraction that would change is at most ``tolerance``. A quarter of the nodes skip each update to
    prevent labels from oscillating. Votes from nodes with over 100 neighbours are weighted by
    inverse degree, so a hub cannot absorb the whole graph into its community. Skipping and
    tie-breaking are hash-based, so the result is deterministic.
    """
    if tolerance < 0:
        raise ValueError("the tolerance may not be negative")
    symmetric_edges = materialize(symmetrize_edges(edges).distinct())
    vote_weights = symmetric_edges.groupBy(F.col("src").alias("node")).agg(
        F.expr("least(1000, ceil(100000 / count(*))) AS vote")
    )
    labels, node_count = materialize_with_count(
        vote_weights.selectExpr("node", "vote", "node AS label")
    )
    best_label = F.expr(
        "max_by(label, votes + pmod(xxhash64(label), 1000000) / 1000000) AS best"
    )
    with closing(IterativeSkewJoin("src")) as join:
        for step in _bounded_steps(max_steps, "labelling"):
            votes = join(
                symmetric_edges, labels.selectExpr("node AS src", "label", "vote")
            )
            vote_totals = votes.groupBy("dst", "label").agg(
                F.sum("vote").alias("votes")
            )
            best_labels = vote_totals.groupBy(F.col("dst").alias("node")).agg(
                best_label
            )
            updated = labels.join(best_labels, "node").selectExpr(
                "node",
                "vote",
                f"if(pmod(xxhash64({step}, node), 4) = 0, label, best) AS label",
                "label != best AS restless",
            )
            previous_labels = labels
            labels, unconverged_count = materialize_with(
                updated, F.count_if("restless")
            )
            release_materialized(previous_labels)
            if unconverged_count <= tolerance * node_count:
                break
    labelled = nodes.join(labels, "node", "left")
    return labelled.selectExpr(*nodes.columns, "coalesce(label, node) AS label")


def _bounded_steps(max_steps: int | None, operation: str) -> Iterator[int]:
    for step in count(1):
        if max_steps is not None and step > max_steps:
            raise IterationLimitError(
                f"the {operation} was not finished after {max_steps} steps"
            )
        yield step


def _double_path_lengths(paths: DataFrame, edge_count: int) -> DataFrame:
    """Extend all shortest paths up to some ``length`` to all those up to twice that length.

    The join's output size is computed first, and the join is skipped if the result would exceed
    both the original edge count and ``_PATHS_ALWAYS_AFFORDABLE``.
    """
    max_length, path_count = paths.agg(F.max("length"), F.count("*")).first()
    prefixes = paths.filter(F.col("length") == max_length).selectExpr(
        "src AS origin", "dst AS src"
    )
    join_keys = prefixes.selectExpr("src", "1 AS head").union(
        paths.selectExpr("src", "0 AS head")
    )
    pair_counts = join_keys.groupBy("src").agg(
        F.expr("double(sum(head)) * sum(1 - head) AS pairs")
    )
    (join_size,) = pair_counts.agg(F.sum("pairs")).first()
    if not join_size or path_count + join_size > max(
        edge_count, _PATHS_ALWAYS_AFFORDABLE
    ):
        return paths
    joined = skew_join(prefixes, paths, "src")
    extended = joined.selectExpr(
        "origin AS src", "dst", f"length + {max_length} AS length"
    )
    shortest = (
        extended.unionByName(paths)
        .groupBy("src", "dst")
        .agg(F.expr("min(length) AS length"))
    )
    doubled = materialize(shortest)
    release_materialized(paths)
    return doubled


def _relabel(
    rows: DataFrame, column: str, parent_map: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their ``parent`` in ``parent_map``, if they have one."""
    joined = skew_join(
        rows, parent_map.toDF(column, "_new"), column, "left", keys_like=keys_like
    )
    return joined.selectExpr(
        *(f"coalesce(_new, {c}) AS {c}" if c == column else c for c in rows.columns)
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
