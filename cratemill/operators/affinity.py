"""Similarity metrics for linked artists in the stored graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemill.operators.changes import canonicalize_links
from cratemill.operators.graph import shared_neighbours
from cratemill.operators.profiles import select_song_columns
from cratemill.operators.scaling import Scaling, drop_incomplete_songs
from cratemill.operators.skew import skew_join
from cratemill.schemas import MEASURES
from cratemill.sources.scratch import materialize


def compute_link_affinity(
    links: DataFrame,
    artists: DataFrame,
    tags: DataFrame,
    credits: DataFrame,
    songs: DataFrame,
) -> DataFrame:
    """Compute shared neighbours, shared genres and audio distance for each linked artist pair.

    Both artists must exist in ``artists``. The distance is the Euclidean distance between the
    centroids of their standardized song features, excluding songs with missing values.
    """
    edges = canonicalize_links(links).toDF("src", "dst").filter("src != dst")
    valid_edges = edges.distinct()
    for endpoint in ("src", "dst"):
        valid_edges = skew_join(
            valid_edges,
            artists.select("id").toDF(endpoint),
            endpoint,
            "left_semi",
            keys_like=edges,
        )
    valid_edges = materialize(valid_edges.select("src", "dst"))

    genres = tags.groupBy("artist").agg(F.collect_set("genre").alias("genres"))
    artist_features = materialize(
        genres.join(_artist_audio_centroids(credits, songs), "artist", "full")
    )
    enriched = valid_edges.join(shared_neighbours(valid_edges), ["src", "dst"], "left")
    for endpoint in ("src", "dst"):
        endpoint_features = artist_features.toDF(
            endpoint, f"{endpoint}_genres", f"{endpoint}_centre"
        )
        enriched = skew_join(
            enriched, endpoint_features, endpoint, "left", keys_like=valid_edges
        )
    squared_diffs = (
        f"pow(src_centre[{i}] - dst_centre[{i}], 2)" for i in range(len(MEASURES))
    )
    return enriched.selectExpr(
        "src AS source",
        "dst AS target",
        "coalesce(shared_neighbours, 0L) AS shared_neighbours",
        "coalesce(array_size(array_intersect(src_genres, dst_genres)), 0L) AS shared_genres",
        f"round(sqrt({' + '.join(squared_diffs)}), 6) AS distance",
    )


def _artist_audio_centroids(credits: DataFrame, songs: DataFrame) -> DataFrame:
    complete_songs = drop_incomplete_songs(select_song_columns(songs, *MEASURES))
    standardized = Scaling.fit(complete_songs).standardize(complete_songs)
    artist_songs = skew_join(
        credits.distinct(), standardized, "song", keys_like=credits
    )
    return artist_songs.groupBy("artist").agg(
        F.array(*map(F.avg, MEASURES)).alias("centre")
    )
