"""Jobs that each clean the raw tables and write one table of the normalized catalog.

Tables are written as ``db_<name>``, so the output directory can be used as input to the analysis
jobs. Ids that cannot be converted to UUIDs are written to ``quarantine/<kind>_malformed_ids``. With
``strict``, any malformed id fails the job before the table is written.
"""

from pyspark.sql import DataFrame, SparkSession

from cratemill.operators import cleaning, normalize
from cratemill.operators.cleaning import MIN_FOLLOWERS
from cratemill.schemas import CATALOG_SCHEMAS
from cratemill.sources.scratch import materialize
from cratemill.sources.workspace import Workspace


def artist_entities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Write the cleaned artists, keyed by UUID."""
    return _write_catalog_table(
        Workspace(spark, data_dir, out_dir), "artists", strict, min_followers
    )


def album_entities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the cleaned albums, keyed by UUID, with parsed release dates."""
    return _write_catalog_table(Workspace(spark, data_dir, out_dir), "albums", strict)


def song_entities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the songs that have audio features, with song and album ids converted to UUIDs."""
    return _write_catalog_table(Workspace(spark, data_dir, out_dir), "songs", strict)


def genre_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Write the genres of the cleaned artists, with surrogate keys derived from the genre names."""
    return _write_catalog_table(
        Workspace(spark, data_dir, out_dir), "genres", strict, min_followers
    )


def artist_album_bridge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the artist-album bridge table for the cleaned albums."""
    return _write_catalog_table(
        Workspace(spark, data_dir, out_dir), "artists_albums", strict
    )


def artist_song_bridge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the artist-song bridge table for the songs that have audio features."""
    return _write_catalog_table(
        Workspace(spark, data_dir, out_dir), "artists_songs", strict
    )


def artist_genre_bridge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Write the artist-genre bridge table for the cleaned artists."""
    return _write_catalog_table(
        Workspace(spark, data_dir, out_dir), "artists_genres", strict, min_followers
    )


def undirected_edges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Write the distinct undirected edges between cleaned artists and their related artists."""
    return _write_catalog_table(
        Workspace(spark, data_dir, out_dir), "artists_artists", strict, min_followers
    )


def get_cleaned_rows(
    workspace: Workspace, kind: str, min_followers: int = MIN_FOLLOWERS
) -> DataFrame:
    """Return the cleaned artists, cleaned albums or merged songs from a workspace's raw tables."""
    if kind == "artists":
        return cleaning.clean_raw_artists(workspace.read("raw_artists"), min_followers)
    if kind == "albums":
        return cleaning.clean_raw_albums(workspace.read("raw_albums")).drop(
            "edition", "market_count"
        )
    return cleaning.merge_raw_songs(
        workspace.read("raw_songs"), workspace.read("raw_features")
    )


def _write_catalog_table(
    workspace: Workspace, table: str, strict: bool, min_followers: int = MIN_FOLLOWERS
) -> DataFrame:
    kind, build = normalize.CATALOG_BUILDERS[table]
    df = get_cleaned_rows(workspace, kind, min_followers)
    required_columns = {
        *CATALOG_SCHEMAS[table].names,
        *normalize.REQUIRED_IDS[kind],
        normalize.LISTED_IDS[kind],
    }
    if table.endswith("genres"):
        required_columns.add("genres")
    cleaned = materialize(
        df.select(*(column for column in df.columns if column in required_columns))
    )
    malformed = normalize.find_malformed_ids(cleaned, kind)
    if strict:
        normalize.require_no_malformed_ids(
            workspace.write(f"quarantine/{kind}_malformed_ids", malformed)
        )
        return workspace.write(f"db_{table}", build(cleaned))
    outputs = {
        f"db_{table}": build(cleaned),
        f"quarantine/{kind}_malformed_ids": malformed,
    }
    return workspace.write_all(outputs)[0]
