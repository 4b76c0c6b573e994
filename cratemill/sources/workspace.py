"""Input and output directory management for a single job run."""

import logging
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cratemill.sources import files
from cratemill.sources.csv_files import write_csv
from cratemill.sources.scratch import new_output_path
from cratemill.sources.tables import read_table, table_path, write_table

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_OUTPUT_MARKER = "_CRATEMILL_OUTPUT"


class Workspace:
    """Reads tables from ``data_dir`` and writes named outputs under ``out_dir``.

    A rerun overwrites its outputs, so two checks protect unrelated data: the directories must not
    overlap, and ``out_dir`` must be new, empty or created by a cratemill job. If ``out_dir`` is
    omitted, outputs are written to a new directory under the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        if out_dir:
            _claim_output_dir(spark, out_dir, data_dir)
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir or new_output_path(spark, "output")
        log.info("writing to %s", self.out_dir)

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return files.join_path(self.out_dir, *parts)

    def read(self, table_name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, table_name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the output ``name.parquet`` and return a DataFrame that reads it back."""
        return write_table(df, table_path(self.out_dir, name))

    def export(self, name: str, df: DataFrame, *, append: bool = False) -> str:
        """Overwrite or append to the CSV directory ``name.csv``, with headers, and return its path."""
        path = self.path(f"{name}.csv")
        write_csv(df, path, append=append)
        return path

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Compute ``df`` once, write it as Parquet and CSV, and return the Parquet table."""
        written_df = self.write(name, df)
        self.export(name, written_df)
        return written_df

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write multiple tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.write, *item) for item in tables.items())
        )

    def export_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Export multiple tables to CSV concurrently."""
        run_concurrently(
            self.spark, *(partial(self.export, *item) for item in tables.items())
        )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Collection[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``action`` for each name concurrently and return the results keyed by name."""
    return dict(
        zip(names, run_concurrently(spark, *(partial(action, name) for name in names)))
    )


def _claim_output_dir(spark: SparkSession, out_dir: str, data_dir: str) -> None:
    if files.paths_overlap(spark, data_dir, out_dir):
        raise ValueError(
            f"the output folder {out_dir} overlaps the input folder {data_dir}"
        )
    entries = files.list_entry_names(spark, out_dir)
    if not entries:
        files.touch(spark, files.join_path(out_dir, _OUTPUT_MARKER))
    elif _OUTPUT_MARKER not in entries:
        raise ValueError(
            f"the output folder {out_dir} holds files that no job has written"
        )
