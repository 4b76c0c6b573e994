"""Resumable pipeline stages whose completed outputs are reused after a restart."""

import logging
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from cratemill.sources import files
from cratemill.sources.tables import validate_tables, table_path
from cratemill.sources.workspace import Workspace

log = logging.getLogger(__name__)


class StageRunner:
    """Validates a run's ``input_tables`` and writes only the outputs that are not yet complete.

    Each completed stage has a marker file named with a hash of the input file metadata and the
    settings. If either changes, the markers no longer match and every stage is recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        input_tables: Sequence[str],
        settings: Sequence[object],
    ):
        validate_tables(spark, data_dir, input_tables)
        self.spark = spark
        self.workspace = Workspace(spark, data_dir, out_dir)
        signature = repr(
            (_fingerprint_input_files(spark, data_dir, input_tables), *settings)
        )
        self._marker = f"_FINISHED_{sha256(signature.encode()).hexdigest()[:16]}"

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the output table ``name``, first writing ``build()`` to it if it is incomplete."""
        path = table_path(self.workspace.out_dir, name)
        if self._is_finished(path):
            return self.spark.read.parquet(path)
        output_df = self.workspace.write(name, build())
        self._finish(path)
        return output_df

    def export(self, name: str, build: Callable[[], DataFrame]) -> None:
        """Write ``build()`` to the CSV directory ``name`` unless it is already complete."""
        if not self._is_finished(self.workspace.path(f"{name}.csv")):
            self._finish(self.workspace.export(name, build()))

    def publish(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write ``build()`` as both Parquet and CSV, and return the Parquet table."""
        output_df = self.table(name, build)
        self.export(name, lambda: output_df)
        return output_df

    def _is_finished(self, path: str) -> bool:
        return files.exists(self.spark, files.join_path(path, self._marker))

    def _finish(self, path: str) -> None:
        files.touch(self.spark, files.join_path(path, self._marker))
        log.info("finished %s", path)


def _fingerprint_input_files(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> tuple:
    """Return the file count and a hash of file paths, sizes and mtimes. No content is read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([table_path(data_dir, name) for name in tables])
    summary = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return tuple(summary.first())
