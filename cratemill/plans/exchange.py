"""Jobs that read and write the crawl's CSV files.

The input is ``crawl_files``, a table with the full text of one file per row. Records that are
truncated, lack an id or contain a cell of the wrong type are written to
``quarantine/<kind>_records`` with their source file and the reason. Repeated headers are skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemill.operators import cleaning
from cratemill.operators.dedup import keep_first
from cratemill.schemas import FEATURES_SCHEMA, RECORD_SCHEMAS
from cratemill.sources import csv_files
from cratemill.sources.scratch import materialize
from cratemill.sources.workspace import Workspace, run_concurrently

_SONG_COLUMNS = RECORD_SCHEMAS["songs"].names


def load_artists_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the artist files into the typed table ``artists``, keeping duplicates."""
    return _load_table(Workspace(spark, data_dir, out_dir), "artists")


def load_albums_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the album files into the typed table ``albums``, keeping duplicates."""
    return _load_table(Workspace(spark, data_dir, out_dir), "albums")


def load_songs_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the song files into the typed table ``songs``, keeping duplicates."""
    return _load_table(Workspace(spark, data_dir, out_dir), "songs")


def load_features_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the audio-feature files into the typed table ``features``, keeping duplicates."""
    return _load_table(Workspace(spark, data_dir, out_dir), "features")


def csv_id_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the distinct ids in each kind's files, for use as input to the next crawl.

    Only the first cell of each record is parsed, so a truncated record still yields its id.
    Writes ``<kind>_ids.csv``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    records = csv_files.split_records(workspace.read("crawl_files"))
    ids = records.select(
        "kind", csv_files.extract_first_cell(F.col("record")).alias("id")
    )
    id_counts = ids.groupBy("kind", "id").agg(F.count("*").alias("records"))
    distinct_ids = workspace.write("ids", id_counts.filter("id NOT IN ('', 'id')"))
    workspace.export_all(
        {
            f"{kind}_ids": distinct_ids.filter(F.col("kind") == kind).select("id")
            for kind in RECORD_SCHEMAS
        }
    )
    return distinct_ids


def export_songs_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    append: bool = False,
) -> DataFrame:
    """Write the raw songs to ``songs.csv`` and return its contents, read back as strings."""
    workspace = Workspace(spark, data_dir, out_dir)
    songs = workspace.read("raw_songs").select(*_SONG_COLUMNS).replace("", None)
    path = workspace.export("songs", songs, append=append)
    return csv_files.read_csv_text(spark, path, _SONG_COLUMNS)


def merge_features_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the song and feature records in file order, then join them.

    Writes ``songs_deduplicated`` as a table, and ``songs_merged`` as both a table and CSV.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    songs, features = run_concurrently(
        spark,
        lambda: workspace.write(
            "songs_deduplicated", keep_first(_load_valid_records(workspace, "songs"))
        ),
        lambda: keep_first(_load_valid_records(workspace, "features")),
    )
    merged = cleaning.merge_features(songs, features).select(
        *_SONG_COLUMNS, *FEATURES_SCHEMA.names
    )
    return workspace.publish("songs_merged", merged)


def combine_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the raw songs with song files from later crawl runs, keeping the first record per id.

    ``file_id`` is null for songs already in ``raw_songs``. Writes ``songs_combined``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    existing_songs = workspace.read("raw_songs").drop("fetched_at")
    combined = cleaning.merge_crawl_runs(
        existing_songs, _load_valid_records(workspace, "songs")
    )
    return workspace.write(
        "songs_combined", combined.select(*_SONG_COLUMNS, "file_id", "copies")
    )


def _load_valid_records(workspace: Workspace, kind: str) -> DataFrame:
    """Parse the files for ``kind`` once, quarantine invalid records and return the valid ones."""
    parsed_df = materialize(csv_files.load_records(workspace.read("crawl_files"), kind))
    workspace.write(
        f"quarantine/{kind}_records", csv_files.get_invalid_records(parsed_df)
    )
    return csv_files.get_valid_records(parsed_df)


def _load_table(workspace: Workspace, kind: str) -> DataFrame:
    return workspace.write(kind, _load_valid_records(workspace, kind)).drop("position")
