"""Jobs that flatten landed API responses into the crawl's four CSV tables.

Each job is incremental and idempotent, so it can be rerun as the responses table grows. It records
processed responses in a journal and appends only new ones, so a restart writes no duplicates. It
returns all rows appended so far, with the ``seq`` of their source response.

Outputs: ``<kind>.csv``, whose files contain the rows in arrival order when sorted by path,
``quarantine/<kind>_responses`` and ``journal/<kind>``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemill.operators.flatten import (
    extract_artist_mentions,
    join_artist_descriptions,
    endpoints_for_kind,
    parse_nested_rows,
    parse_artist_responses,
    unnest_rows,
)
from cratemill.operators.skew import skew_join
from cratemill.schemas import RECORD_SCHEMAS, TABLE_SCHEMAS
from cratemill.sources.responses import HTTP_OK, get_malformed_responses
from cratemill.sources.scratch import materialize
from cratemill.sources.stored import AppendTable, CsvLog
from cratemill.sources.workspace import Workspace, run_concurrently


def ingest_artists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append one artist per related-artists response, with attributes from its first mention."""
    return _ingest(Workspace(spark, data_dir, out_dir), "artists").drop("position")


def ingest_albums(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the albums from each artist's paginated release list."""
    return _ingest(Workspace(spark, data_dir, out_dir), "albums")


def ingest_songs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the tracks from album lookups and from the additional track pages of long albums."""
    return _ingest(Workspace(spark, data_dir, out_dir), "songs")


def ingest_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the audio features returned by batch lookups."""
    return _ingest(Workspace(spark, data_dir, out_dir), "features")


def _ingest(workspace: Workspace, kind: str) -> DataFrame:
    spark = workspace.spark
    journal_path = workspace.path("journal", kind)
    if kind == "artists":
        nested_df = _nest_new_artist_responses(workspace, journal_path)
    else:
        nested_df = parse_nested_rows(
            _get_unprocessed_responses(workspace.read("responses"), kind, journal_path),
            [kind],
        )
    journal = AppendTable(spark, journal_path, nested_df.schema)
    journal.append(nested_df, journal.next_batch())

    # Replay the journal into both outputs batch by batch. This also recovers an interrupted run.
    csv_log = CsvLog(spark, workspace.path(f"{kind}.csv"))
    quarantine = AppendTable(
        spark,
        workspace.path("quarantine", f"{kind}_responses"),
        TABLE_SCHEMAS["responses"],
    )
    for batch_id in range(
        min(csv_log.next_batch(), quarantine.next_batch()), journal.next_batch()
    ):
        batch_df = journal.read(batch_id)
        sorted_df = unnest_rows(batch_df.orderBy("seq"), kind).select(
            *RECORD_SCHEMAS[kind].names
        )
        run_concurrently(
            spark,
            partial(csv_log.append, sorted_df, batch_id),
            partial(quarantine.append, get_malformed_responses(batch_df), batch_id),
        )
    return unnest_rows(journal.read(), kind).drop("fetched_at")


def _nest_new_artist_responses(workspace: Workspace, journal_path: str) -> DataFrame:
    """Build nested rows for new artist responses and earlier ones still missing a description.

    An artist's description can appear in any earlier response, so parsed responses are kept in a
    separate journal.
    """
    parsed_journal_path = workspace.path("journal", "artist_responses")
    new_responses = parse_artist_responses(
        _get_unprocessed_responses(
            workspace.read("responses"), "artists", parsed_journal_path
        )
    )
    parsed_journal = AppendTable(
        workspace.spark, parsed_journal_path, new_responses.schema
    )
    parsed_journal.append(new_responses, parsed_journal.next_batch())
    pending_responses = _get_unprocessed_responses(
        parsed_journal.read(), "artists", journal_path
    )
    mentions = extract_artist_mentions(parsed_journal.read())
    if parsed_journal.next_batch() > 1:
        pending_ids = materialize(
            pending_responses.selectExpr("request_id AS id").distinct()
        )
        mentions = skew_join(mentions, pending_ids, "id", "left_semi")
    return join_artist_descriptions(pending_responses, mentions)


def _get_unprocessed_responses(
    responses: DataFrame, kind: str, journal_path: str
) -> DataFrame:
    """Return the responses not yet in the journal, identified without reading response bodies."""
    journal = AppendTable(
        responses.sparkSession, journal_path, responses.select("seq").schema
    )
    if not journal.commits():
        return responses
    is_relevant = (F.col("status") == HTTP_OK) & F.col("endpoint").isin(
        *endpoints_for_kind(kind)
    )
    unprocessed_seqs = (
        responses.filter(is_relevant)
        .select("seq")
        .join(journal.read(), "seq", "left_anti")
    )
    return responses.join(materialize(unprocessed_seqs), "seq", "left_semi")
