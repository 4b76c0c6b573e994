"""Jobs that plan the next requests for a stopped or running crawl."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemill.operators import crawl_state
from cratemill.operators.audits import union_reports
from cratemill.operators.cleaning import (
    MIN_FOLLOWERS,
    clean_raw_albums,
    clean_raw_artists,
)
from cratemill.operators.crawl_state import (
    ALBUMS_PER_LOOKUP,
    FEATURES_PER_LOOKUP,
    PAGE_SIZE,
)
from cratemill.operators.dedup import keep_first
from cratemill.operators.ranking import with_global_row_number
from cratemill.schemas import RAW_TABLES, RECORD_SCHEMAS
from cratemill.sources.csv_files import read_csv_text
from cratemill.sources.scratch import materialize
from cratemill.sources.tables import read_table, read_tables
from cratemill.sources.workspace import Workspace, map_concurrently

log = logging.getLogger(__name__)

# Maximum number of album batches processed in one session of the song crawl.
BATCHES_PER_SESSION = 13050


def next_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Find pages with a ``next`` link to them but no usable response. Writes ``pending_pages``."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.write(
        "pending_pages", crawl_state.next_pages(workspace.read("responses"), page_size)
    )


def pending_artists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the crawl frontier: artists discovered but not expanded. Writes ``pending_artists``."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.write(
        "pending_artists", crawl_state.pending_artists(workspace.read("responses"))
    )


def failed_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the requests that never received a usable response. Writes ``retry_queue``."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.write(
        "retry_queue", crawl_state.failed_requests(workspace.read("responses"))
    )


def unavailable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the album and song ids whose lookups always returned null, so they are not retried."""
    return crawl_state.unavailable_ids(read_table(spark, data_dir, "responses"))


def album_list_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Build album requests for cleaned artists without albums. Writes ``album_list_requests``."""
    workspace = Workspace(spark, data_dir, out_dir)
    artists = clean_raw_artists(workspace.read("raw_artists"), min_followers)
    album_artist_ids = workspace.read("raw_albums").selectExpr("explode(artists) AS id")
    requests = crawl_state.get_pending_keys(artists, album_artist_ids).selectExpr(
        "'artist_albums' AS endpoint", "id AS request_id", "0 AS page_offset"
    )
    return workspace.write("album_list_requests", requests)


def album_lookup_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = ALBUMS_PER_LOOKUP,
) -> DataFrame:
    """Batch the cleaned albums without songs into lookup requests. Writes ``albums_requests``."""
    workspace = Workspace(spark, data_dir, out_dir)
    fetched_keys = workspace.read("raw_songs").selectExpr("album AS id")
    return _plan_lookups(
        workspace,
        "albums",
        clean_raw_albums(workspace.read("raw_albums")),
        fetched_keys,
        size,
    )


def feature_lookup_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = FEATURES_PER_LOOKUP,
) -> DataFrame:
    """Batch the songs without features into lookup requests. Writes ``audio_features_requests``."""
    workspace = Workspace(spark, data_dir, out_dir)
    target_keys = workspace.read("raw_songs")
    fetched_keys = workspace.read("raw_features")
    return _plan_lookups(workspace, "audio_features", target_keys, fetched_keys, size)


def album_batches(
    spark: SparkSession, data_dir: str, *, size: int = ALBUMS_PER_LOOKUP
) -> DataFrame:
    """Split all cleaned albums into lookup batches, in reverse order of the cleaned album table."""
    return crawl_state.collect_batch_ids(_batch_albums(spark, data_dir, size))


def capped_album_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = ALBUMS_PER_LOOKUP,
    batches: int = BATCHES_PER_SESSION,
) -> DataFrame:
    """Limit ``album_batches`` to the first ``batches`` for one crawl session; 0 means no limit.

    Logs a warning with the number of deferred batches, if there are any.
    """
    batched = _batch_albums(spark, data_dir, size)
    (total_batches,) = batched.selectExpr("coalesce(max(batch) + 1, 0)").first()
    if 0 < batches < total_batches:
        log.warning(
            "%d of %d album batches are left for a later session",
            total_batches - batches,
            total_batches,
        )
    return crawl_state.collect_batch_ids(crawl_state.limit_batches(batched, batches))


def export_work_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Write the survivors of each stage as ``<crawl>_work_list.csv`` for the crawl that follows.

    The album crawl gets the kept artists' ids, the song crawl the kept albums with most markets
    first, and the feature crawl the distinct songs; otherwise the order is that of arrival. Returns
    the ``place`` of every id as it is read back from the files in the order of their names.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    albums = clean_raw_albums(workspace.read("raw_albums"))
    export_specs = {
        "albums": (
            clean_raw_artists(workspace.read("raw_artists"), min_followers),
            ["id"],
            ["seq"],
        ),
        "songs": (
            albums,
            RECORD_SCHEMAS["albums"].names,
            [F.desc(F.size("markets")), "seq"],
        ),
        "features": (
            keep_first(workspace.read("raw_songs")),
            RECORD_SCHEMAS["songs"].names,
            ["seq"],
        ),
    }

    def export_and_read_back(crawl: str) -> DataFrame:
        df, columns, order_by = export_specs[crawl]
        ordered = df.filter("id != ''").orderBy(*order_by).select(*columns)
        path = workspace.export(f"{crawl}_work_list", ordered)
        records = read_csv_text(spark, path, columns).selectExpr(
            "id",
            "_metadata.file_name AS file_id",
            "monotonically_increasing_id() AS position",
        )
        numbered = with_global_row_number(
            materialize(records), ["file_id", "position"], "place"
        )
        return numbered.select(F.lit(crawl).alias("crawl"), "place", "id")

    return union_reports(
        map_concurrently(spark, export_specs, export_and_read_back).values()
    )


def ingest_progress(
    spark: SparkSession, data_dir: str, *, min_followers: int = MIN_FOLLOWERS
) -> DataFrame:
    """Report the number of rows written and keys still pending for each crawl stage."""
    artists, albums, songs, features = read_tables(spark, data_dir, *RAW_TABLES)
    related_artist_ids = artists.selectExpr("explode(related_artists) AS id")
    album_artist_ids = albums.selectExpr("explode(artists) AS id")
    stage_progress = crawl_state.stage_progress
    return union_reports(
        [
            stage_progress("artists", artists, related_artist_ids, artists),
            stage_progress(
                "albums",
                albums,
                clean_raw_artists(artists, min_followers),
                album_artist_ids,
            ),
            stage_progress(
                "songs",
                songs,
                clean_raw_albums(albums),
                songs.selectExpr("album AS id"),
            ),
            stage_progress("features", features, songs, features),
        ]
    )


def _batch_albums(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    albums = clean_raw_albums(read_table(spark, data_dir, "raw_albums"))
    reverse_order = ["market_count", F.desc("seq")]
    return crawl_state.assign_batches(
        albums.select("id", "market_count", "seq"), size, reverse_order
    )


def _plan_lookups(
    workspace: Workspace,
    endpoint: str,
    target_keys: DataFrame,
    fetched_keys: DataFrame,
    size: int,
) -> DataFrame:
    batched = crawl_state.assign_batches(
        crawl_state.get_pending_keys(target_keys, fetched_keys), size
    )
    requests = crawl_state.collect_batch_ids(batched).selectExpr(
        "batch",
        f"'{endpoint}' AS endpoint",
        "array_join(ids, ',') AS request_id",
        "ids",
    )
    workspace.write(f"{endpoint}_requests", requests)
    return batched.select("id", "batch")
