"""Jobs that deduplicate, filter and merge the raw tables.

Reruns overwrite the outputs. Output tables retain ``seq`` so that downstream steps can recover the
arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemill.operators import cleaning
from cratemill.operators.cleaning import CRAWLED_ALBUM_TYPES, MIN_FOLLOWERS
from cratemill.operators.crawl_state import PAGE_SIZE
from cratemill.operators.dedup import keep_first
from cratemill.schemas import FEATURES_SCHEMA, RECORD_SCHEMAS, TABLE_SCHEMAS
from cratemill.sources.tables import read_table, read_tables
from cratemill.sources.workspace import Workspace


def clean_artists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Deduplicate artists, keeping the first row per id, then filter by ``min_followers``.

    Writes ``artists_deduplicated``, ``artists_filtered``, and ``artist_ids.csv`` as the work list
    for the album crawl.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    deduplicated = workspace.write(
        "artists_deduplicated", keep_first(workspace.read("raw_artists"))
    )
    filtered = workspace.write(
        "artists_filtered", cleaning.filter_popular_artists(deduplicated, min_followers)
    )
    workspace.export("artist_ids", filtered.select("id"))
    return filtered.select(*RECORD_SCHEMAS["artists"].names)


def clean_albums(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate albums, keeping the first row per id, then select the edition with most markets.

    Writes ``albums_deduplicated``, and ``albums_filtered`` sorted by descending market count.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    deduplicated = workspace.write(
        "albums_deduplicated", keep_first(workspace.read("raw_albums"))
    )
    canonical = cleaning.select_canonical_albums(deduplicated)
    ordered = canonical.orderBy(*cleaning.album_preference_order(canonical)).select(
        *deduplicated.columns
    )
    return workspace.write("albums_filtered", ordered).select(
        *RECORD_SCHEMAS["albums"].names
    )


def clean_songs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate songs, keeping the first row per id. Writes ``songs_deduplicated``."""
    workspace = Workspace(spark, data_dir, out_dir)
    deduplicated = workspace.write(
        "songs_deduplicated", keep_first(workspace.read("raw_songs"))
    )
    return deduplicated.select(*RECORD_SCHEMAS["songs"].names)


def album_song_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collect each album's songs in crawl order. Writes ``album_songs`` as a table and as CSV."""
    workspace = Workspace(spark, data_dir, out_dir)
    songs = keep_first(workspace.read("raw_songs"))
    return workspace.publish("album_songs", cleaning.collect_album_songs(songs))


def album_song_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Paginate each album's songs to support albums of any size. Writes ``album_song_pages``."""
    workspace = Workspace(spark, data_dir, out_dir)
    songs = keep_first(workspace.read("raw_songs"))
    return workspace.write(
        "album_song_pages", cleaning.paginate_album_songs(songs, page_size)
    )


def merge_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join songs to audio features, using the first row per id of each. Writes ``songs_merged``."""
    workspace = Workspace(spark, data_dir, out_dir)
    merged = cleaning.merge_raw_songs(
        workspace.read("raw_songs"), workspace.read("raw_features")
    )
    return workspace.write("songs_merged", merged).select(
        *RECORD_SCHEMAS["songs"].names, *FEATURES_SCHEMA.names
    )


def album_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every available album to its canonical edition, so that references can be remapped."""
    return cleaning.map_album_editions(read_table(spark, data_dir, "raw_albums"))


def albums_by_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the kept albums by their number of markets. Writes ``albums_by_reach.csv`` in order."""
    workspace = Workspace(spark, data_dir, out_dir)
    ranked = cleaning.rank_albums_by_market_count(
        cleaning.clean_raw_albums(workspace.read("raw_albums"))
    )
    workspace.export("albums_by_reach", ranked.orderBy("place"))
    return ranked


def albums_in_scope(
    spark: SparkSession,
    data_dir: str,
    *,
    min_followers: int = MIN_FOLLOWERS,
    types: Sequence[str] = CRAWLED_ALBUM_TYPES,
) -> DataFrame:
    """Filter albums to the crawl scope: by default, albums and singles by the cleaned artists."""
    raw_artists, raw_albums = read_tables(spark, data_dir, "raw_artists", "raw_albums")
    artists = cleaning.clean_raw_artists(raw_artists, min_followers)
    return cleaning.filter_albums_by_artists(raw_albums, artists, types).select(
        *RECORD_SCHEMAS["albums"].names
    )


def songs_in_scope(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_followers: int = MIN_FOLLOWERS,
    types: Sequence[str] = CRAWLED_ALBUM_TYPES,
) -> DataFrame:
    """Cascade the filters from the cleaned artists to their canonical albums, songs and features.

    Writes ``<kind>_in_scope`` for all four kinds. Returns the songs with a ``has_features`` flag.
    """
    workspace = Workspace(spark, data_dir, out_dir)

    def write_in_scope(kind: str, df: DataFrame) -> DataFrame:
        return workspace.write(
            f"{kind}_in_scope", df.select(*TABLE_SCHEMAS[f"raw_{kind}"].names)
        )

    artists = write_in_scope(
        "artists",
        cleaning.clean_raw_artists(workspace.read("raw_artists"), min_followers),
    )
    candidates = cleaning.filter_albums_by_artists(
        workspace.read("raw_albums"), artists, types
    )
    albums = write_in_scope("albums", cleaning.select_canonical_albums(candidates))
    raw_songs = workspace.read("raw_songs")
    songs = write_in_scope(
        "songs",
        cleaning.filter_by_parent(keep_first(raw_songs), albums, "album", raw_songs),
    )
    all_features = keep_first(workspace.read("raw_features"))
    features = write_in_scope("features", all_features.join(songs, "id", "left_semi"))

    feature_flags = features.select("id", F.lit(True).alias("has_features"))
    return (
        songs.select("id", "name", "album")
        .join(feature_flags, "id", "left")
        .fillna(False)
    )
