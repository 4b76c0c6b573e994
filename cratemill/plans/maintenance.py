"""Jobs that merge a new crawl into a stored catalog.

The stored tables live in ``out_dir``, which the analysis jobs can read as their input. The first
run seeds them from the ``db_*`` inputs, and later runs with the same ``out_dir`` update them
incrementally. A merge writes only changed rows and commits atomically, so an interrupted run leaves
either the old or the new table. Merges are idempotent: reapplying the same crawl changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemill.operators import changes
from cratemill.operators.audits import union_reports
from cratemill.operators.cleaning import MIN_FOLLOWERS
from cratemill.operators.normalize import (
    REQUIRED_IDS,
    find_malformed_ids,
    normalize_release_dates,
    require_no_malformed_ids,
)
from cratemill.operators.profiles import album_profile
from cratemill.operators.skew import skew_join
from cratemill.operators.statistics import by_measure, get_statistic_columns
from cratemill.plans.catalog import get_cleaned_rows
from cratemill.schemas import CATALOG_SCHEMAS, DOUBLE, MEASURES, STRING, build_struct
from cratemill.session import PARQUET_COMPRESSION_CONF, preferring
from cratemill.sources.scratch import materialize
from cratemill.sources.stored import KeyedTable, transaction
from cratemill.sources.tables import open_keyed_table
from cratemill.sources.workspace import Workspace, map_concurrently, run_concurrently

ALBUM_PROFILE_SCHEMA = build_struct(
    album=STRING, **dict.fromkeys(get_statistic_columns(), DOUBLE)
)


def upsert_artists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Upsert cleaned artists into ``db_artists`` and return the table with each row's outcome."""
    workspace = Workspace(spark, data_dir, out_dir)
    return _upsert(
        _stored(workspace, "db_artists"),
        _get_incoming_rows(workspace, "artists", min_followers),
    )


def upsert_albums(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert cleaned albums into ``db_albums`` and return the table with each row's outcome."""
    workspace = Workspace(spark, data_dir, out_dir)
    return _upsert(
        _stored(workspace, "db_albums"),
        normalize_release_dates(_get_incoming_rows(workspace, "albums")),
    )


def upsert_songs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert crawled songs into ``db_songs`` and return the table with each row's outcome."""
    workspace = Workspace(spark, data_dir, out_dir)
    return _upsert(
        _stored(workspace, "db_songs"), _get_incoming_rows(workspace, "songs")
    )


def sync_artist_genres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Replace the stored genre tags of re-crawled artists and return the tags added and removed."""
    workspace = Workspace(spark, data_dir, out_dir)
    artists, genres_table, tags_table = run_concurrently(
        spark,
        lambda: materialize(
            _get_incoming_rows(workspace, "artists", min_followers).select(
                "id", "genres"
            )
        ),
        lambda: _stored(workspace, "db_genres"),
        lambda: _stored(workspace, "db_artists_genres"),
    )
    existing_genres = genres_table.read()
    # Merge genres first so that a committed tag never references a missing genre.
    genres_table.merge(changes.find_missing_genres(existing_genres, artists))
    return _apply_changes(
        tags_table, changes.diff_tags(tags_table.read(), existing_genres, artists)
    )


def sync_artist_songs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the stored credits of re-crawled songs, and return the credits added and removed."""
    return _sync_credits(Workspace(spark, data_dir, out_dir), "songs")


def sync_artist_albums(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the stored credits of re-crawled albums, and return the credits added and removed."""
    return _sync_credits(Workspace(spark, data_dir, out_dir), "albums")


def sync_related_artists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Update the stored related-artist graph and return the edges added and removed."""
    workspace = Workspace(spark, data_dir, out_dir)
    crawled_artists = _get_incoming_rows(workspace, "artists", min_followers).select(
        "id", "related_artists"
    )
    artists, edges_table = run_concurrently(
        spark,
        lambda: materialize(crawled_artists),
        lambda: _stored(workspace, "db_artists_artists"),
    )
    return _apply_changes(
        edges_table, changes.diff_relations(edges_table.read(), artists)
    )


def merge_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Merge a crawl into all eight stored tables in one commit and return change counts per table.

    Counts are of distinct ids or pairs: ``stored`` before the merge, ``added``, ``updated``,
    ``removed``, and the ``total`` read back afterwards. Ids that cannot be converted to keys are
    written to ``quarantine/malformed_ids``. With ``strict``, they fail the job before any stored
    table is modified.
    """
    with preferring(spark, PARQUET_COMPRESSION_CONF):
        return _merge_all(Workspace(spark, data_dir, out_dir), strict, min_followers)


def refresh_album_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the crawled songs and recompute the stored profiles of only the affected albums.

    Maintains ``album_profiles`` and ``profiled_songs``, which holds the underlying song measures.
    Profiles of albums with no remaining songs are deleted. Returns the recomputed profiles with
    one row per album and measure.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    crawled_songs = _get_incoming_rows(workspace, "songs").select(
        "id", "album", *MEASURES
    )
    songs_table = KeyedTable(
        spark, workspace.path("profiled_songs"), crawled_songs.schema, ["id"]
    )
    profiles_table = KeyedTable(
        spark, workspace.path("album_profiles"), ALBUM_PROFILE_SCHEMA, ["album"]
    )
    incoming_songs, _, _ = run_concurrently(
        spark,
        lambda: materialize(crawled_songs),
        lambda: songs_table.seed(lambda: workspace.read("db_songs")),
        lambda: profiles_table.seed(lambda: album_profile(workspace.read("db_songs"))),
    )

    existing_songs = songs_table.read()
    affected_albums = materialize(
        changes.find_affected_albums(existing_songs, incoming_songs)
    )
    affected_album_songs = skew_join(
        existing_songs, affected_albums, "album", "left_semi"
    )
    refreshed_profiles = materialize(
        album_profile(
            materialize(changes.upsert_rows(affected_album_songs, incoming_songs))
        )
    )

    # Merge profiles first: until the songs are merged, a restart finds the same affected albums.
    profiles_table.merge(
        refreshed_profiles,
        deletes=affected_albums.join(refreshed_profiles, "album", "left_anti"),
    )
    songs_table.merge(changes.diff_rows(existing_songs, incoming_songs))
    return by_measure(refreshed_profiles, ["album"])


def _merge_all(workspace: Workspace, strict: bool, min_followers: int) -> DataFrame:
    spark = workspace.spark

    def load_cleaned_rows(kind: str) -> DataFrame:
        return materialize(
            get_cleaned_rows(workspace, kind, min_followers).drop(
                "fetched_at", "markets"
            )
        )

    cleaned_dfs = map_concurrently(spark, REQUIRED_IDS, load_cleaned_rows)
    malformed_ids = union_reports(
        find_malformed_ids(df, kind) for kind, df in cleaned_dfs.items()
    )
    quarantined_ids = workspace.write("quarantine/malformed_ids", malformed_ids)
    if strict:
        require_no_malformed_ids(quarantined_ids)

    tables = {
        name: open_keyed_table(spark, workspace.out_dir, f"db_{name}")
        for name in CATALOG_SCHEMAS
    }
    with transaction(*tables.values()):
        map_concurrently(
            spark,
            tables,
            lambda name: tables[name].seed(lambda: workspace.read(f"db_{name}")),
        )
    existing_dfs = {name: table.read() for name, table in tables.items()}
    existing_keys = {name: table.packed_keys() for name, table in tables.items()}
    incoming_dfs = map_concurrently(
        spark,
        cleaned_dfs,
        lambda kind: changes.prepare_incoming_rows(cleaned_dfs[kind], kind),
    )

    def merge_table(name: str) -> DataFrame:
        return _apply_changes(
            tables[name],
            changes.compute_table_changes(name, existing_dfs, incoming_dfs),
        )

    with transaction(*tables.values()):
        applied_changes = map_concurrently(spark, tables, merge_table)
    return union_reports(
        changes.summarize_merge(
            name, existing_keys[name], applied_changes[name], table.packed_keys()
        )
        for name, table in tables.items()
    )


def _stored(workspace: Workspace, name: str) -> KeyedTable:
    table = open_keyed_table(workspace.spark, workspace.out_dir, name)
    table.seed(lambda: workspace.read(name))
    return table


def _get_incoming_rows(
    workspace: Workspace, kind: str, min_followers: int = MIN_FOLLOWERS
) -> DataFrame:
    return changes.prepare_incoming_rows(
        get_cleaned_rows(workspace, kind, min_followers), kind
    )


def _upsert(table: KeyedTable, incoming_df: DataFrame) -> DataFrame:
    existing_df = table.read()
    changes_df = materialize(changes.diff_rows(existing_df, incoming_df))
    table.merge(changes_df)
    unchanged_df = existing_df.join(
        changes_df.filter("outcome = 'updated'"), "id", "left_anti"
    )
    return unchanged_df.withColumn("outcome", F.lit("unchanged")).unionByName(
        changes_df
    )


def _sync_credits(workspace: Workspace, kind: str) -> DataFrame:
    incoming_df, credits_table = run_concurrently(
        workspace.spark,
        lambda: materialize(
            _get_incoming_rows(workspace, kind).select("id", "artists")
        ),
        lambda: _stored(workspace, f"db_artists_{kind}"),
    )
    return _apply_changes(
        credits_table, changes.diff_credits(credits_table.read(), incoming_df)
    )


def _apply_changes(table: KeyedTable, changes_df: DataFrame) -> DataFrame:
    flagged_df = changes_df.withColumn("deleted", F.col("outcome") == "removed")
    if table.schema == CATALOG_SCHEMAS["artists_artists"]:
        # An undirected edge may be stored in either direction. The reverse edge is not reported.
        edge = "struct(source, target, outcome, deleted)"
        reverse_edge = "struct(target AS source, source AS target, string(NULL) AS outcome, deleted)"
        flagged_df = flagged_df.selectExpr(
            f"inline(if(deleted, array({edge}, {reverse_edge}), array({edge})))"
        )
    if table.snapshot_is_due():
        applied_df = materialize(flagged_df)
        table.merge(
            applied_df.filter("NOT deleted"), deletes=applied_df.filter("deleted")
        )
    else:
        applied_df = table.log_changes(flagged_df)
    return applied_df.filter("outcome IS NOT NULL").drop("deleted")
