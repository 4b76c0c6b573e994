"""Streaming jobs. Each processes new data incrementally and returns its full output table.

Input tables are landing directories that receive Parquet files. The checkpoint and the output table
are both stored in ``out_dir``. Rerunning a job with the same directory resumes from the checkpoint
without losing or duplicating rows, even after an interruption.

``files_per_batch`` limits the micro-batch size. Jobs that keep the first record give precedence to
earlier batches, so batch boundaries do not affect the result as long as files arrive in order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from cratemill.operators.cleaning import filter_available_albums, with_edition_columns
from cratemill.operators.crawl_state import (
    aggregate_artist_activity,
    count_hourly_outcomes,
)
from cratemill.operators.flatten import (
    POSITION_BITS,
    SELF_CONTAINED_KINDS,
    identified_rows,
    parse_nested_rows,
    unnest_rows,
    with_unique_seq,
)
from cratemill.operators.profiles import (
    select_song_columns,
    join_credits_to_tags,
    compute_tag_weights,
)
from cratemill.operators.skew import skew_join
from cratemill.schemas import (
    DOUBLE,
    TIMESTAMP,
    LONG,
    MEASURES,
    TABLE_SCHEMAS,
    STRING,
    build_struct,
)
from cratemill.sources import files
from cratemill.sources.responses import get_malformed_responses
from cratemill.sources.scratch import release_materialized, materialize
from cratemill.sources.stored import AppendTable, KeyedTable
from cratemill.sources.tables import table_path
from cratemill.sources.workspace import Workspace
from cratemill.streaming import state
from cratemill.streaming.feeds import (
    LateRowsError,
    run_available_now,
    read_file_sink_stream,
    build_file_sink_writer,
    build_table_sink_writer,
    read_table_stream,
)

_RECENT_IDS_SCHEMA = build_struct(id=STRING, fetched_at=TIMESTAMP)
_MOMENTS_SCHEMA = build_struct(
    build_struct(genre=STRING, measure=STRING, n=LONG),
    **dict.fromkeys(["mean", "std", "minimum", "maximum", "squares"], DOUBLE),
)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flatten incoming responses into ``raw_albums``, ``raw_songs`` and ``raw_features``.

    Malformed responses are written to ``quarantine/responses``. ``out_dir`` can be used as input to
    the batch or streaming cleaning jobs. Returns each appended row's response ``seq``, position
    within that response, and ids.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    albums_df, songs_df, features_df = (
        spark.read.schema(TABLE_SCHEMAS[f"raw_{kind}"])
        .parquet(path)
        .selectExpr(
            f"shiftright(seq, {POSITION_BITS}) AS seq",
            f"int(seq & {2**POSITION_BITS - 1}) AS position",
            f"'{kind}' AS kind",
            "id",
            "album" if kind == "songs" else "string(NULL) AS album",
        )
        for kind, path in _append_raw_rows(
            workspace, SELF_CONTAINED_KINDS, files_per_batch
        ).items()
    )
    return albums_df.union(songs_df).union(features_df)


def stream_responses_to_songs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Build merged songs from responses via ``raw_songs``, ``raw_features`` and ``new_songs``.

    Each step is a query that streams from the previous step's table. Returns ``merged_songs``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    paths = _append_raw_rows(
        workspace, ("songs", "features"), files_per_batch, identified_rows
    )
    songs_df, features_df = (
        read_file_sink_stream(workspace, path, TABLE_SCHEMAS[f"raw_{kind}"])
        for kind, path in paths.items()
    )
    deduplicated_df = _append_and_read_stream(
        workspace, "new_songs", state.deduplicate_stream(songs_df)
    )
    return _append_stream(
        workspace,
        "merged_songs",
        state.join_first_records(deduplicated_df, features_df),
    )


def stream_dedup_songs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each song to ``new_songs`` the first time its id is seen."""
    workspace = Workspace(spark, data_dir, out_dir)
    songs_df = read_table_stream(workspace, "raw_songs", files_per_batch).drop(
        "fetched_at"
    )
    return _append_stream(workspace, "new_songs", state.deduplicate_stream(songs_df))


def stream_dedup_albums_within(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    hours: float = 24,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append albums to ``new_albums`` unless they were also fetched in the preceding ``hours``.

    Files must arrive in ``fetched_at`` order. Only ids from the last ``hours`` are retained, in
    ``recent_albums``. Spark's ``dropDuplicatesWithinWatermark`` is not suitable here, because a
    dropped duplicate must also reset the deduplication window.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    albums_df = read_table_stream(workspace, "raw_albums", files_per_batch)
    output_table = AppendTable(spark, workspace.path("new_albums"), albums_df.schema)
    recent_ids_table = KeyedTable(
        spark, workspace.path("recent_albums"), _RECENT_IDS_SCHEMA, ["id"]
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        recent_ids_df = recent_ids_table.read()
        output_table.append(
            state.filter_after_inactivity_gap(batch_df, recent_ids_df, hours), batch_id
        )
        recent_ids_table.replace(
            state.update_recent_ids(batch_df, recent_ids_df, hours), batch_id
        )

    run_available_now(
        workspace,
        new_albums=build_table_sink_writer(albums_df, recent_ids_table, commit_batch),
    )
    return output_table.read()


def stream_merge_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each song to ``merged_songs`` once it and its features have arrived, in either order."""
    workspace = Workspace(spark, data_dir, out_dir)
    input_streams = (
        read_table_stream(workspace, table_name, files_per_batch)
        for table_name in ("raw_songs", "raw_features")
    )
    return _append_stream(
        workspace, "merged_songs", state.join_first_records(*input_streams)
    )


def stream_merge_features_within(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    hours: float = 24,
    lateness_hours: float = 24,
    splits: int = 4,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append songs and features fetched at most ``hours`` apart to ``song_feature_pairs``.

    Files must land in order of ``fetched_at``, give or take ``lateness_hours``. Later rows cannot
    be paired any more. The run then raises ``LateRowsError``, and so does every further one until
    someone has taken note and removed the file ``_LATE_ROWS``. ``splits`` tasks share the rows of
    an id; it must stay the same from run to run. The first run notes in ``backlog`` which of the
    rows that have already landed need no such sharing.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    input_streams = [
        read_table_stream(workspace, table_name, files_per_batch)
        for table_name in ("raw_songs", "raw_features")
    ]
    backlog = _get_initial_backlog(workspace, "song_feature_pairs")
    pairs_df = state.interval_join(
        *input_streams, hours, lateness_hours, splits, backlog
    )
    output_path = workspace.path("song_feature_pairs")
    marker_path = workspace.path("_LATE_ROWS")
    if run_available_now(
        workspace, song_feature_pairs=build_file_sink_writer(pairs_df, output_path)
    ):
        files.touch(spark, marker_path)
    if files.exists(spark, marker_path):
        raise LateRowsError(
            f"rows came too late to be paired; remove {marker_path} to accept that"
        )
    return spark.read.schema(pairs_df.schema).parquet(output_path)


def stream_canonical_albums(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the most widely available edition of each album into ``best_editions``.

    The first row for each id is staged in ``new_editions`` if the album is available.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    output_columns = ["id", "name", "artists", "total_tracks", "market_count"]
    albums_df = with_edition_columns(
        read_table_stream(workspace, "raw_albums", files_per_batch)
    )
    deduplicated_df = state.deduplicate_stream(
        albums_df.select(*output_columns, "seq", "edition")
    )
    editions_df = _append_and_read_stream(
        workspace, "new_editions", filter_available_albums(deduplicated_df)
    )
    best_editions_df = _upsert_stream(
        workspace, "best_editions", state.select_best_editions(editions_df), ["edition"]
    )
    return best_editions_df.select(*output_columns, "editions")


def stream_artist_frontier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the artists that the crawl has discovered and expanded in ``artist_frontier``."""
    workspace = Workspace(spark, data_dir, out_dir)
    activity_df = aggregate_artist_activity(
        read_table_stream(workspace, "responses", files_per_batch)
    ).drop("mentions")
    return _upsert_stream(workspace, "artist_frontier", activity_df, ["id"])


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count crawl requests by hour, endpoint and outcome in ``crawl_progress``.

    The state is only a few rows per hour, so no watermark is used and all late responses count.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    counts_df = count_hourly_outcomes(
        read_table_stream(workspace, "responses", files_per_batch)
    )
    return _upsert_stream(
        workspace, "crawl_progress", counts_df, ["hour_start", "endpoint"]
    )


def stream_genre_moments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each genre's mean, standard deviation, min and max in ``genre_moments`` as songs arrive."""
    workspace = Workspace(spark, data_dir, out_dir)
    tag_weights_df = materialize(
        compute_tag_weights(
            workspace.read("db_artists"), workspace.read("db_artists_genres")
        )
    )
    credits_df = workspace.read("db_artists_songs")
    moments_table = KeyedTable(
        spark, workspace.path("genre_moments"), _MOMENTS_SCHEMA, ["genre", "measure"]
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_credits_df = skew_join(
            credits_df, select_song_columns(batch_df), "song", "left_semi"
        )
        song_genres_df = join_credits_to_tags(batch_credits_df, tag_weights_df).drop(
            "artist"
        )
        moments_table.replace(
            state.update_moments(moments_table.read(), batch_df, song_genres_df),
            batch_id,
        )

    songs_df = read_table_stream(workspace, "db_songs", files_per_batch).select(
        "id", *MEASURES
    )
    run_available_now(
        workspace,
        genre_moments=build_table_sink_writer(songs_df, moments_table, commit_batch),
    )
    return moments_table.read().drop("squares")


def _append_raw_rows(
    workspace: Workspace,
    kinds: Sequence[str],
    files_per_batch: int | None,
    extract_rows: Callable[[DataFrame, str], DataFrame] = unnest_rows,
) -> dict[str, str]:
    """Append new rows to the raw table for each of ``kinds`` and return the table paths.

    One query parses the response bodies into a journal table, and the other queries stream from it.
    """
    nested_df = parse_nested_rows(
        read_table_stream(workspace, "responses", files_per_batch), kinds
    )
    run_available_now(
        workspace,
        journal=build_file_sink_writer(
            nested_df, workspace.path("journal", "responses")
        ),
    )
    parsed_df = read_file_sink_stream(
        workspace, workspace.path("journal", "responses"), nested_df.schema
    )
    paths = {kind: table_path(workspace.out_dir, f"raw_{kind}") for kind in kinds}
    writers = {
        f"raw_{kind}": build_file_sink_writer(
            with_unique_seq(extract_rows(parsed_df, kind)), path
        )
        for kind, path in paths.items()
    }
    quarantine_table = AppendTable(
        workspace.spark,
        workspace.path("quarantine", "responses"),
        TABLE_SCHEMAS["responses"],
    )
    run_available_now(
        workspace,
        **writers,
        quarantine=build_table_sink_writer(
            get_malformed_responses(parsed_df),
            quarantine_table,
            quarantine_table.append,
        ),
    )
    return paths


def _get_initial_backlog(workspace: Workspace, query_name: str) -> Row:
    """Return the backlog summary recorded by the first run.

    It determines how the join state is partitioned, so it must never change.
    """
    backlog_df = state.describe_backlog(
        workspace.read("raw_songs"), workspace.read("raw_features")
    )
    backlog_table = AppendTable(
        workspace.spark, workspace.path("backlog"), backlog_df.schema
    )
    if not backlog_table.commits() and files.exists(
        workspace.spark, workspace.path("checkpoints", query_name)
    ):
        raise ValueError(
            f"the checkpoint cannot be resumed without {backlog_table.path}; use a new folder"
        )
    backlog_table.append(backlog_df, 0)
    return backlog_table.read().first()


def _append_stream(workspace: Workspace, name: str, stream_df: DataFrame) -> DataFrame:
    table = AppendTable(workspace.spark, workspace.path(name), stream_df.schema)
    run_available_now(
        workspace, **{name: build_table_sink_writer(stream_df, table, table.append)}
    )
    return table.read()


def _append_and_read_stream(
    workspace: Workspace, name: str, stream_df: DataFrame
) -> DataFrame:
    """Append to the table ``name`` and read it back as a stream for a downstream stateful query.

    The writing query finishes first, so every batch in the table's directory is committed.
    """
    _append_stream(workspace, name, stream_df)
    files.touch(workspace.spark, workspace.path(name, "_FOLLOWED"))
    return read_file_sink_stream(
        workspace, workspace.path(name), stream_df.schema
    ).select(*stream_df.columns)


def _upsert_stream(
    workspace: Workspace, name: str, stream_df: DataFrame, key: list[str]
) -> DataFrame:
    table = KeyedTable(workspace.spark, workspace.path(name), stream_df.schema, key)
    run_available_now(
        workspace,
        **{
            name: build_table_sink_writer(
                stream_df,
                table,
                lambda batch_df, batch_id: table.merge(batch_df, batch=batch_id),
            )
        },
    )
    return table.read()
