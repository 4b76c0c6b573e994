"""Data quality jobs that validate each pipeline stage and report the rows dropped by cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemill.operators import audits
from cratemill.operators.cleaning import MIN_FOLLOWERS, clean_raw_albums
from cratemill.operators.dedup import keep_first
from cratemill.schemas import RAW_TABLES, RECORD_SCHEMAS
from cratemill.sources.responses import check_bodies, get_malformed_responses
from cratemill.sources.scratch import materialize
from cratemill.sources.tables import read_table, read_tables
from cratemill.sources.workspace import Workspace, map_concurrently

# Foreign keys of the stored catalog, as (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("db_songs", "album", "db_albums"),
    ("db_artists_songs", "artist", "db_artists"),
    ("db_artists_songs", "song", "db_songs"),
    ("db_artists_genres", "artist", "db_artists"),
    ("db_artists_genres", "genre", "db_genres"),
)
LINK_KEYS = (
    ("db_artists_albums", "artist", "db_artists"),
    ("db_artists_albums", "album", "db_albums"),
    ("db_artists_artists", "source", "db_artists"),
    ("db_artists_artists", "target", "db_artists"),
)


def response_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count responses by outcome: usable, unreadable or failed. Writes ``quarantine/responses``."""
    workspace = Workspace(spark, data_dir, out_dir)
    validated = materialize(check_bodies(workspace.read("responses")))
    workspace.write("quarantine/responses", get_malformed_responses(validated))
    return audits.count_response_outcomes(validated)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV file for repeated headers, wrong field counts and missing ids."""
    return audits.summarize_file_structure(read_table(spark, data_dir, "crawl_files"))


def id_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source ids that are malformed or would collide as UUIDs."""
    return audits.union_reports(
        audits.find_invalid_keys(read_table(spark, data_dir, f"raw_{kind}"), kind)
        for kind in ("artists", "albums", "songs")
    )


def conflicting_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting duplicate rows, where keeping the first row loses information."""

    def find_conflicts(kind: str) -> DataFrame:
        return audits.find_conflicting_duplicates(
            read_table(spark, data_dir, f"raw_{kind}"), kind
        )

    return audits.union_reports(
        map_concurrently(spark, RECORD_SCHEMAS, find_conflicts).values()
    )


def cleaning_funnel(
    spark: SparkSession, data_dir: str, *, min_followers: int = MIN_FOLLOWERS
) -> DataFrame:
    """Count the artists, albums and songs remaining after each cleaning step."""
    return audits.compute_cleaning_funnel(
        *read_tables(spark, data_dir, *RAW_TABLES), min_followers
    )


def merge_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids dropped by the feature join: songs without features and features without a song."""
    return audits.find_unmatched_ids(
        *read_tables(spark, data_dir, "raw_songs", "raw_features")
    )


def feature_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, zero and out-of-range audio feature values, which profiles use unchanged."""
    return audits.check_feature_ranges(
        keep_first(read_table(spark, data_dir, "raw_features"))
    )


def incomplete_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned albums whose crawled song count differs from ``total_tracks``."""
    raw_albums, raw_songs = read_tables(spark, data_dir, "raw_albums", "raw_songs")
    return audits.find_incomplete_albums(
        clean_raw_albums(raw_albums), keep_first(raw_songs)
    )


def catalog_integrity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count foreign key violations in the stored catalog. Writes orphan rows under ``dangling``."""
    workspace = Workspace(spark, data_dir, out_dir)
    relations = {
        f"{table}.{column}": (
            workspace.read(table),
            column,
            workspace.read(parent_table),
        )
        for table, column, parent_table in FOREIGN_KEYS
    }
    workspace.write_all(
        {
            f"dangling/{name}": audits.find_orphan_rows(*relation)
            for name, relation in relations.items()
        }
    )
    return audits.union_reports(
        audits.check_referential_integrity(name, *relation)
        for name, relation in relations.items()
    )


def dangling_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count references to each missing artist or album in album credits and related-artist edges.

    Writes the orphan rows under ``dangling``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    relations = {
        f"{table}.{column}": (table, column, parent_table)
        for table, column, parent_table in LINK_KEYS
    }

    def audit_relation(relation: str) -> DataFrame:
        table, column, parent_table = relations[relation]
        orphans = audits.find_orphan_rows(
            workspace.read(table), column, workspace.read(parent_table)
        )
        written = workspace.write(f"dangling/{relation}", orphans)
        return written.select(
            F.lit(relation).alias("relation"), F.col(column).alias("missing_id")
        )

    missing_ids = audits.union_reports(
        map_concurrently(spark, relations, audit_relation).values()
    )
    return missing_ids.groupBy("relation", "missing_id").agg(
        F.count("*").alias("dangling_rows")
    )
