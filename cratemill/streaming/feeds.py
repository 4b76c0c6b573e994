"""Streaming sources and sinks, and a query runner that uses the ``availableNow`` trigger."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cratemill.schemas import RAW_TABLES, TABLE_SCHEMAS
from cratemill.session import is_local_mode, preferring
from cratemill.sources import files
from cratemill.sources.stored import BatchFolder
from cratemill.sources.tables import InputError, is_file_sink_table, table_path
from cratemill.sources.workspace import Workspace

# State that tracks every id outgrows the heap, so use RocksDB with changelog checkpointing.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_UNLIMITED_FILE_AGE = "36500d"


class LateRowsError(RuntimeError):
    """Raised when a watermark dropped late rows, leaving the result incomplete."""


def read_table_stream(
    workspace: Workspace, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of an input table in arrival order.

    Without ``files_per_batch``, all pending files form one micro-batch. The limit is ignored for
    tables written by a streaming file sink, because files within a sink batch are unordered.
    """
    path = table_path(workspace.data_dir, table_name)
    if not files.exists(workspace.spark, path):
        raise InputError(f"{path} is missing")
    if is_file_sink_table(workspace.spark, path):
        stream_df = read_file_sink_stream(workspace, path, TABLE_SCHEMAS[table_name])
        return stream_df.dropna(subset="id") if table_name in RAW_TABLES else stream_df
    reader = workspace.spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so the table can be either a single file or a landing directory.
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(workspace.data_dir))
    return reader.option("maxFileAge", _UNLIMITED_FILE_AGE).parquet(
        table_path(escaped_dir, f"{{{table_name}}}")
    )


def run_available_now(workspace: Workspace, **writers: DataStreamWriter) -> int:
    """Run the named queries concurrently on all data that has arrived since their last run.

    Returns the number of late rows dropped by their watermarks.
    """
    conf = {
        **_ROCKSDB_STATE_STORE_CONF,
        "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1),
    }
    if is_local_mode(workspace.spark):
        # Streaming queries never coalesce partitions, and each of the default 200 opens a state store.
        conf["spark.sql.shuffle.partitions"] = str(
            workspace.spark.sparkContext.defaultParallelism
        )
    queries = []
    try:
        with preferring(workspace.spark, conf):
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", workspace.path("checkpoints", name)
                )
                queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    progress_updates = (
        progress for query in queries for progress in query.recentProgress
    )
    return sum(
        op.numRowsDroppedByWatermark
        for progress in progress_updates
        for op in progress.stateOperators
    )


def build_file_sink_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends exactly once to a Parquet table that other streams can read."""
    return stream_df.writeStream.format("parquet").option("path", path)


def read_file_sink_stream(
    workspace: Workspace, path: str, schema: StructType
) -> DataFrame:
    """Stream the committed batches of a table written by ``build_file_sink_writer``."""
    return (
        workspace.spark.readStream.schema(schema)
        .option("maxFileAge", _UNLIMITED_FILE_AGE)
        .parquet(path)
    )


def build_table_sink_writer(
    stream_df: DataFrame,
    table: BatchFolder,
    commit_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that commits each batch to ``table`` exactly once using ``commit_batch``.

    Batches contain new or updated rows. Spark replays the last batch after a restart. If that batch
    is already committed, it goes to the ``noop`` sink, because the rows must still be computed to
    update the query's own state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.commits():
            batch_df.write.format("noop").mode("append").save()
        else:
            commit_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
