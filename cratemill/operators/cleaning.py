"""Cleaning rules that reduce raw crawl data to one row per artist, album and song.

A crawl fetches many entities more than once. Deduplication keeps the first fetch and filters apply
to that row only, even if a later duplicate would pass.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemill.functions.keys import null_safe_hash_key
from cratemill.functions.text import fold_case
from cratemill.operators.dedup import arrival_order, keep_first
from cratemill.operators.ranking import with_global_row_number, running_total
from cratemill.operators.skew import skew_join
from cratemill.schemas import FEATURES_SCHEMA
from cratemill.sources.scratch import materialize

# Minimum follower count to keep an artist, and the album types that the album crawl requests.
MIN_FOLLOWERS = 1000
CRAWLED_ALBUM_TYPES = ("album", "single")


def filter_popular_artists(
    artists: DataFrame, min_followers: int = MIN_FOLLOWERS
) -> DataFrame:
    """Keep artists with at least ``min_followers`` followers, dropping those with a null count."""
    return artists.filter(F.col("followers") >= min_followers)


def clean_raw_artists(
    raw_artists: DataFrame, min_followers: int = MIN_FOLLOWERS
) -> DataFrame:
    """Deduplicate artists by id, keeping the first row, then filter by follower count."""
    return filter_popular_artists(keep_first(raw_artists), min_followers)


def filter_albums_by_type(
    albums: DataFrame, types: Sequence[str] = CRAWLED_ALBUM_TYPES
) -> DataFrame:
    """Keep albums whose type exactly matches one of ``types``."""
    return albums.filter(F.col("type").isin(*types))


def with_edition_columns(albums: DataFrame) -> DataFrame:
    """Add ``market_count`` and ``edition``, a hash key shared by all editions of an album.

    Editions match on case-folded name, ordered artists and track count, using null-safe equality.
    Adding both columns before any shuffle lets Spark prune the name and array columns wherever only
    these two are needed.
    """
    if "edition" in albums.columns:
        return albums
    return albums.withColumns(
        {
            "market_count": F.expr("coalesce(array_size(markets), 0)"),
            "edition": null_safe_hash_key(
                fold_case(F.col("name")).alias("name"), "artists", "total_tracks"
            ),
        }
    )


def filter_available_albums(albums: DataFrame) -> DataFrame:
    """Add the edition columns and keep albums available in at least one market."""
    return with_edition_columns(albums).filter("market_count > 0")


def album_preference_order(albums: DataFrame) -> list[Column | str]:
    """Return the sort order for ranking albums: most markets first, then earliest arrival."""
    return [F.desc("market_count"), *arrival_order(albums)]


def select_canonical_albums(albums: DataFrame) -> DataFrame:
    """Select the most widely available edition of each album. Input ids must be unique."""
    return keep_first(
        filter_available_albums(albums), ["edition"], album_preference_order(albums)
    )


def clean_raw_albums(raw_albums: DataFrame) -> DataFrame:
    """Deduplicate albums by id, keeping the first row, then select the canonical editions."""
    return select_canonical_albums(keep_first(with_edition_columns(raw_albums)))


def map_album_editions(raw_albums: DataFrame) -> DataFrame:
    """Map each available album to its canonical edition, and count that album's editions."""
    order_cols = arrival_order(raw_albums)
    available_albums = filter_available_albums(
        keep_first(with_edition_columns(raw_albums))
    )
    editions = materialize(
        available_albums.select("id", "edition", "market_count", *order_cols)
    )
    edition_groups = editions.groupBy("edition").agg(
        F.min_by("id", F.struct(-F.col("market_count"), *order_cols)).alias("kept_id"),
        F.count("*").alias("editions"),
    )
    mapping = skew_join(editions, edition_groups, "edition")
    return mapping.select("id", "kept_id", "market_count", "editions")


def rank_albums_by_market_count(albums: DataFrame) -> DataFrame:
    """Rank canonical albums by descending market count, storing the rank in ``place``."""
    projected = albums.select("id", "name", "market_count", *arrival_order(albums))
    ranked = with_global_row_number(projected, album_preference_order(albums), "place")
    return ranked.select("id", "name", "market_count", "place")


def collect_album_songs(songs: DataFrame) -> DataFrame:
    """Collect each album's song ids into an array in arrival order. Song ids must be unique.

    Each array must fit in a single row; ``paginate_album_songs`` has no such limit.
    """
    sort_struct = F.struct(*arrival_order(songs), "id")
    song_ids = F.sort_array(F.collect_list(sort_struct))["id"]
    return (
        songs.filter("album IS NOT NULL").groupBy("album").agg(song_ids.alias("songs"))
    )


def paginate_album_songs(songs: DataFrame, page_size: int) -> DataFrame:
    """Like ``collect_album_songs``, but paginated so that no task has to hold a whole album."""
    order_cols = arrival_order(songs)
    album_songs = songs.filter("album IS NOT NULL").selectExpr(
        "album", "id", *order_cols, "1 AS one"
    )
    numbered = running_total(album_songs, ["album"], order_cols, "one", "place")
    page_offset = F.expr(f"(place - 1) div {page_size} * {page_size}").alias(
        "page_offset"
    )
    song_ids = F.expr("sort_array(collect_list((place, id))).id AS songs")
    return numbered.groupBy("album", page_offset).agg(song_ids)


def merge_features(songs: DataFrame, features: DataFrame) -> DataFrame:
    """Inner join songs with their audio features on ``id``.

    Ids must be unique on both sides. The result keeps the songs' arrival order columns.
    """
    return songs.join(features.select("id", *FEATURES_SCHEMA.names), "id")


def merge_raw_songs(raw_songs: DataFrame, raw_features: DataFrame) -> DataFrame:
    """Join the first row of each song with its first features row, reusing both dedup shuffles."""
    return merge_features(keep_first(raw_songs), keep_first(raw_features))


def filter_by_parent(
    children: DataFrame,
    parents: DataFrame,
    foreign_key: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Keep children whose ``foreign_key`` is a parent id. See ``skew_join`` for ``keys_like``."""
    parent_ids = parents.select(F.col("id").alias(foreign_key))
    matched = skew_join(
        children, parent_ids, foreign_key, "left_semi", keys_like=keys_like
    )
    return matched.select(*children.columns)


def fetch_rows_by_key(
    df: DataFrame, selected_keys: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the full rows whose ``key`` is in ``selected_keys``, without duplicating any row."""
    return df.join(selected_keys.select(key), key, "left_semi").select(*df.columns)


def filter_albums_by_artists(
    raw_albums: DataFrame,
    artists: DataFrame,
    types: Sequence[str] = CRAWLED_ALBUM_TYPES,
) -> DataFrame:
    """Keep each album's first row if its type is in ``types`` and it credits any of ``artists``.

    Filtering runs on a narrow projection, and the full rows are then fetched by their unique ``seq``.
    """
    credit_cols = ["seq", F.explode("artists").alias("artist")]
    credits = filter_albums_by_type(keep_first(raw_albums), types).select(*credit_cols)
    matched = filter_by_parent(
        credits, artists, "artist", keys_like=raw_albums.select(*credit_cols)
    )
    return fetch_rows_by_key(raw_albums, matched, "seq")


def merge_crawl_runs(*runs: DataFrame) -> DataFrame:
    """Union successive crawl runs, keeping each id's first row and its row count as ``copies``.

    Runs may have different arrival order columns; missing columns are filled with nulls.
    """
    numbered_runs = [
        run.withColumn("run", F.lit(index)) for index, run in enumerate(runs)
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        numbered_runs,
    )
    values = F.struct(*(name for name in unioned.columns if name != "id"))
    first_row = F.min_by(values, F.struct(*arrival_order(unioned)))
    deduplicated = unioned.groupBy("id").agg(
        first_row.alias("first"), F.count("*").alias("copies")
    )
    return deduplicated.select("id", "first.*", "copies")
