"""Materialize intermediate tables in the cluster's shared directory.

Writing a table truncates lineage and survives executor loss. Compared with ``checkpoint()``, the
data is compressed, downstream reads benefit from column pruning, and Spark has accurate size
statistics when it chooses a join strategy.
"""

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cratemill.session import is_local_mode
from cratemill.sources.files import TemporaryFolder, join_path
from cratemill.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Scratch directories by (application ID, shared directory), and each materialized table's location.
_scratch_folders: dict[tuple[str, str], TemporaryFolder] = {}
_materialized_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the library's subdirectory of the checkpoint directory shared by all executors.

    The checkpoint directory must be configured unless the session runs in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cratemill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return join_path(checkpoint_dir, "cratemill")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for persistent output."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, valid until the application exits."""
    scratch_dir = _get_scratch_folder(df.sparkSession)
    path = scratch_dir.new_path()
    materialized_df = write_table(df, path)
    _materialized_tables[materialized_df] = (scratch_dir, path)
    return materialized_df


def materialize_with(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, int | float | None]:
    """Materialize ``df`` and evaluate one aggregate over its rows during the same write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows during the same write."""
    return materialize_with(df, F.count("*"))


def release_materialized(df: DataFrame) -> None:
    """Delete the files behind a ``materialize`` result. This is a no-op for any other DataFrame."""
    if df in _materialized_tables:
        scratch_dir, path = _materialized_tables.pop(df)
        scratch_dir.remove(path)


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    parent_dir = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent_dir)
    if cache_key not in _scratch_folders:
        _scratch_folders[cache_key] = TemporaryFolder(spark, parent_dir)
    return _scratch_folders[cache_key]
