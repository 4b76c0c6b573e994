"""Tables updated through numbered, atomically committed batches.

Each batch is written to its own directory and then committed with an empty marker file. Readers see
only committed batches. After a restart, an uncommitted batch is rewritten under the same batch ID,
so no data is lost or duplicated. Each table supports one writer at a time.

A marker written inside a ``transaction`` includes the transaction ID, and takes effect only once
the transaction's own commit marker exists.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratemill.functions.keys import pack_keys
from cratemill.schemas import BOOLEAN, LONG, build_struct
from cratemill.sources import files
from cratemill.sources.csv_files import write_csv
from cratemill.sources.literals import create_small_dataframe


class BatchFolder:
    """A directory of numbered batches and their commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._transaction: str | None = None

    def commits(self) -> dict[int, str]:
        """Return a mapping of committed batch IDs to batch types, in ascending ID order."""
        names = files.list_entry_names(
            self.spark, files.join_path(self.path, "_commits")
        )
        markers = [name.split(".") for name in names if name[0].isdigit()]
        if any(marker[2:] for marker in markers):
            committed_txns = set(
                files.list_entry_names(self.spark, self._transactions_folder())
            )
            markers = [
                marker for marker in markers if committed_txns.issuperset(marker[2:])
            ]
        return dict(
            sorted((int(batch), batch_type) for batch, batch_type, *_ in markers)
        )

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed one."""
        return max(self.commits(), default=-1) + 1

    def _folder(self, batch: int) -> str:
        return files.join_path(self.path, f"batch={batch:08}")

    def _commit(self, batch: int, batch_type: str) -> None:
        marker_name = ".".join(
            filter(None, [str(batch), batch_type, self._transaction])
        )
        files.touch(self.spark, files.join_path(self.path, "_commits", marker_name))

    def _transactions_folder(self) -> str:
        return files.join_path(
            self.path.rstrip("/").rpartition("/")[0], "_transactions"
        )


@contextmanager
def transaction(first: BatchFolder, *others: BatchFolder) -> Iterator[None]:
    """Atomically commit one batch per table on exit. The tables must share a parent directory."""
    txn_id = uuid4().hex
    for table in (first, *others):
        table._transaction = txn_id
    try:
        yield
    finally:
        for table in (first, *others):
            table._transaction = None
    files.touch(first.spark, files.join_path(first._transactions_folder(), txn_id))


class CsvLog(BatchFolder):
    """An append-only directory of CSV files with headers."""

    def append(self, df: DataFrame, batch: int) -> None:
        """Append ``df`` as the given batch, unless that batch is already committed."""
        if batch not in self.commits():
            write_csv(df, self._folder(batch))
            self._commit(batch, "rows")


class _ParquetBatches(BatchFolder):
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def _store(self, df: DataFrame, batch: int, batch_type: str) -> None:
        df.write.mode("overwrite").parquet(self._folder(batch))
        self._commit(batch, batch_type)

    def _scan(self, batches: Sequence[int], schema: StructType) -> DataFrame:
        if not batches:
            return create_small_dataframe(self.spark, schema, [])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batches)).select(*schema.names)


class AppendTable(_ParquetBatches):
    """An append-only Parquet table."""

    def append(self, df: DataFrame, batch: int) -> None:
        """Append ``df`` as the given batch, unless that batch is already committed."""
        if batch not in self.commits():
            self._store(df.select(*self.schema.names), batch, "rows")

    def read(self, batch: int | None = None) -> DataFrame:
        """Read all committed rows, or only those of the given batch."""
        return self._scan(
            [n for n in self.commits() if batch in (None, n)], self.schema
        )


class KeyedTable(_ParquetBatches):
    """A merge-on-read Parquet table that supports upserts and deletes by a non-null key.

    A merge writes only the changed rows, so its cost scales with batch size rather than table size.
    Readers apply the changes on top of the latest snapshot. Once ``max_changes`` change batches
    have accumulated, the next merge compacts the table into a new snapshot. Older batches are
    retained for in-flight readers; ``superseded`` lists them for cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_changes: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.max_changes = max_changes

    def seed(self, build: Callable[[], DataFrame]) -> None:
        """Initialize the table from ``build()`` if it has no commits yet."""
        if not self.commits():
            self.replace(build(), 0)

    def read(self) -> DataFrame:
        """Read the table as of its latest commit. Later merges do not affect the result."""
        live_batches = self._live_batches()
        snapshot = self._scan(live_batches[:1], self.schema)
        if len(live_batches) < 2:
            return snapshot
        changes = self._scan(
            live_batches[1:], build_struct(self.schema, deleted=BOOLEAN, batch=LONG)
        )
        latest_changes = changes.groupBy(*self.key).agg(
            F.max_by(F.struct("*"), "batch").alias("row")
        )
        return self._overlay(snapshot, latest_changes.select("row.*"))

    def packed_keys(self) -> DataFrame:
        """Return the distinct keys of ``read()`` in ``pack_keys`` form, using one small shuffle."""
        row_versions = self._scan(
            self._live_batches(), build_struct(self.schema, deleted=BOOLEAN, batch=LONG)
        )
        is_deleted = F.expr("max_by(deleted <=> true, batch) AS gone")
        key_states = (
            pack_keys(row_versions, *self.key).groupBy(*self.key).agg(is_deleted)
        )
        return key_states.filter("NOT gone").drop("gone")

    def replace(self, df: DataFrame, batch: int) -> None:
        """Commit ``df`` as a full snapshot, unless the given batch is already committed."""
        if batch not in self.commits():
            self._store(df.select(*self.schema.names), batch, "snapshot")

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Upsert the rows in ``upserts`` and delete the keys in ``deletes`` in a single commit.

        A key must not appear in both. Replaying an already committed ``batch`` is a no-op.
        """
        batch = self.next_batch() if batch is None else batch
        live_batches = self._live_batches()
        if not live_batches:
            self.replace(upserts, batch)
            return
        changes = upserts.select(*self.schema.names, F.lit(False).alias("deleted"))
        if deletes is not None:
            tombstones = deletes.select(*self.key, F.lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if len(live_batches) > self.max_changes:
            self.replace(self._overlay(self.read(), changes), batch)
        elif batch not in self.commits():
            self._store(changes, batch, "changes")

    def snapshot_is_due(self) -> bool:
        """Return whether the next merge must write a full snapshot."""
        return not 0 < len(self._live_batches()) <= self.max_changes

    def log_changes(self, changes: DataFrame) -> DataFrame:
        """Commit ``changes`` (rows with a ``deleted`` flag) on top of a snapshot and read them back.

        Extra columns are stored too, so the batch can also serve as the merge report.
        """
        batch = self.next_batch()
        self._store(changes, batch, "changes")
        return self._scan([batch], changes.schema)

    def superseded(self) -> list[str]:
        """List the batch directories older than the latest snapshot, which new readers skip."""
        live_batches = self._live_batches()
        return [
            self._folder(batch) for batch in self.commits() if batch < live_batches[0]
        ]

    def _live_batches(self) -> list[int]:
        """Return the IDs of the latest snapshot and all subsequent change batches."""
        commits = self.commits()
        snapshot_batch = max(
            (n for n, batch_type in commits.items() if batch_type == "snapshot"),
            default=0,
        )
        return [n for n in commits if n >= snapshot_batch]

    def _overlay(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(changes.select(*self.key), self.key, "left_anti")
        return (
            changes.filter("NOT deleted")
            .select(*self.schema.names)
            .unionByName(unchanged_df)
        )
