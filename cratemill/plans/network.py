"""Jobs that analyze the related-artist graph, keyed by source artist id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cratemill.operators import related
from cratemill.operators.cleaning import MIN_FOLLOWERS, clean_raw_artists
from cratemill.operators.dedup import keep_first
from cratemill.sources.literals import create_small_dataframe
from cratemill.sources.tables import read_table


def related_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode related-artist lists into edges, flagging mutual edges and uncrawled targets."""
    return related.build_annotated_edges(_read_deduplicated_artists(spark, data_dir))


def reachable_artists(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Sequence[str] | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    """Return every artist reachable from the ids in ``start``, with its distance in hops.

    ``start`` defaults to the first crawled artist.
    """
    raw_artists = read_table(spark, data_dir, "raw_artists")
    if start is None:
        seeds = raw_artists.selectExpr("min_by(id, seq) AS id").dropna()
    else:
        seeds = create_small_dataframe(spark, "id string", zip(start))
    return related.reachable_artists(raw_artists, seeds, max_steps)


def artist_components(
    spark: SparkSession,
    data_dir: str,
    *,
    min_followers: int = MIN_FOLLOWERS,
    max_steps: int | None = None,
) -> DataFrame:
    """Find the connected components of the cleaned artists, treating edges as undirected."""
    artists = clean_raw_artists(
        read_table(spark, data_dir, "raw_artists"), min_followers
    )
    return related.find_connected_components(artists, max_steps)


def artist_pagerank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each artist's PageRank in the directed graph. The scores sum to 1."""
    return related.compute_pagerank(
        _read_deduplicated_artists(spark, data_dir), iterations, damping
    )


def spread_genres(
    spark: SparkSession, data_dir: str, *, max_steps: int | None = None
) -> DataFrame:
    """Propagate genres from related artists to untagged artists so their songs can be profiled."""
    return related.propagate_genres(
        _read_deduplicated_artists(spark, data_dir), max_steps
    )


def artist_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    leading: int = 3,
    tolerance: float = 0.01,
    max_steps: int | None = None,
) -> DataFrame:
    """Assign each artist to a densely connected community, labeled with its top ``leading`` genres.

    Iterates until the fraction of artists that would change community is at most ``tolerance``.
    """
    return related.detect_communities(
        _read_deduplicated_artists(spark, data_dir), leading, tolerance, max_steps
    )


def _read_deduplicated_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_first(read_table(spark, data_dir, "raw_artists"))
