"""Analyses of the related-artists graph.

Unless stated otherwise, ``artists`` has one row per ``id`` with its ``related_artists``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemill.operators import graph
from cratemill.operators.dedup import top_n_per_key
from cratemill.operators.ranking import with_global_row_number
from cratemill.operators.skew import skew_join
from cratemill.sources.scratch import materialize

_DISTINCT_GENRES = "array_distinct(array_compact(genres)) AS genres"


def build_related_edges(artists: DataFrame) -> DataFrame:
    """Return a ``src`` to ``dst`` edge per non-null related artist, with its 1-based ``place``."""
    exploded = artists.selectExpr(
        "id AS src", "posexplode(related_artists) AS (index, dst)"
    )
    return exploded.filter("dst IS NOT NULL").selectExpr(
        "src", "dst", "index + 1 AS place"
    )


def build_annotated_edges(artists: DataFrame) -> DataFrame:
    """Return the distinct edges, flagging if each is ``mutual`` and if its target was ``crawled``.

    Grouping by the unordered pair brings both directions together, which avoids a self-join.
    """
    pairs = (
        build_related_edges(artists)
        .groupBy(
            F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
        )
        .agg(
            F.expr("min(if(src <= dst, place, NULL)) AS upward"),
            F.expr("min(if(src >= dst, place, NULL)) AS downward"),
        )
    )
    edges = pairs.selectExpr(
        """stack(2, low, high, upward, high, low, if(low < high, downward, NULL))
            AS (src, dst, place)""",
        "upward IS NOT NULL AND downward IS NOT NULL AS mutual",
    ).filter("place IS NOT NULL")
    crawled_ids = artists.selectExpr("id AS dst", "true AS crawled")
    annotated = skew_join(
        edges, crawled_ids, "dst", "left", keys_like=build_related_edges(artists)
    )
    return annotated.fillna(False, "crawled").select(
        "src", "dst", "place", "mutual", "crawled"
    )


def reachable_artists(
    artists: DataFrame, seeds: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """Return each ``id`` reachable from ``seeds``, with its ``hops`` and a ``crawled`` flag.

    ``artists`` may contain duplicate ids; the edges from all their rows are used.
    """
    edges = build_related_edges(artists).drop("place")
    reachable = graph.shortest_path_lengths(
        edges, seeds.selectExpr("id AS node"), max_steps
    )
    crawled_ids = artists.selectExpr("id", "true AS crawled").distinct()
    return (
        reachable.toDF("id", "hops")
        .join(crawled_ids, "id", "left")
        .fillna(False, "crawled")
    )


def find_connected_components(
    artists: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """Return each artist's connected ``component`` (its smallest id) and ``members`` count."""
    nodes, edges = _build_indexed_graph(artists)
    labelled = materialize(graph.connected_components(nodes, edges, max_steps))
    return _label_groups_by_min_id(labelled, "component")


def compute_pagerank(artists: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each artist's PageRank ``score`` in the directed graph."""
    nodes, edges = _build_indexed_graph(artists)
    return graph.pagerank(nodes, edges, iterations, damping).select("id", "score")


def propagate_genres(artists: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Propagate genres from tagged to untagged artists by the most frequent neighbouring genre."""
    nodes, edges = _build_indexed_graph(artists, _DISTINCT_GENRES)
    untagged = nodes.filter("genres IS NULL OR size(genres) = 0")
    targets = untagged.selectExpr("node AS dst")
    incoming_edges = skew_join(
        graph.symmetrize_edges(edges), targets, "dst", "left_semi"
    )
    seed_labels = nodes.selectExpr("node", "explode(genres) AS label")
    inferred_labels = graph.propagate_seed_labels(
        incoming_edges.distinct(), seed_labels, max_steps
    )
    return untagged.join(inferred_labels, "node", "left").selectExpr(
        "id", "label genre", "hops round_no"
    )


def detect_communities(
    artists: DataFrame,
    num_top_genres: int = 3,
    tolerance: float = 0.01,
    max_steps: int | None = None,
) -> DataFrame:
    """Return each artist's ``community`` (its smallest id), with its size and top genres."""
    nodes, edges = _build_indexed_graph(artists, _DISTINCT_GENRES)
    labelled = materialize(graph.propagate_labels(nodes, edges, tolerance, max_steps))
    tags = labelled.selectExpr("label", "explode(genres) AS genre")
    genre_counts = tags.groupBy("label", "genre").count()
    top_genres = top_n_per_key(
        genre_counts, ["label"], [F.desc("count"), "genre"], num_top_genres, "place"
    )
    genres_by_label = top_genres.groupBy("label").agg(
        F.expr("sort_array(collect_list((place, genre))).genre AS leading_genres")
    )
    communities = skew_join(
        _label_groups_by_min_id(labelled, "community", "label"),
        genres_by_label,
        "label",
        "left",
    )
    return communities.selectExpr(
        "id",
        "community",
        "members",
        "coalesce(leading_genres, array()) AS leading_genres",
    )


def _build_indexed_graph(
    artists: DataFrame, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Assign integer node ids to artists and return the nodes and distinct edges, minus self-loops.

    Iterative algorithms can then shuffle and compare fixed-width integers instead of strings.
    """
    adjacency = artists.selectExpr(
        "id", "array_distinct(related_artists) AS related", *extra_columns
    )
    nodes = with_global_row_number(adjacency, ["id"], "node")
    exploded = nodes.selectExpr("node AS src", "explode(related) AS id")
    edges = skew_join(exploded, nodes.selectExpr("id", "node AS dst"), "id")
    return nodes.drop("related"), edges.filter("src != dst").select("src", "dst")


def _label_groups_by_min_id(
    labelled: DataFrame, output_column: str, *extra_columns: str
) -> DataFrame:
    groups = labelled.groupBy("label").agg(
        F.min("id").alias(output_column), F.count("*").alias("members")
    )
    joined = skew_join(labelled.select("id", "label"), groups, "label")
    return joined.select("id", output_column, "members", *extra_columns)
