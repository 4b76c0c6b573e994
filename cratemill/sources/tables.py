"""Read and write Parquet tables. Table ``name`` is the file or directory ``name.parquet``.

A catalog table may instead be a ``KeyedTable`` in the directory ``name``, maintained by merges.
A raw table may be the output of a streaming file sink, in which case rows with a null id are
dropped on read.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cratemill.schemas import RAW_TABLES, TABLE_SCHEMAS
from cratemill.sources import files
from cratemill.sources.stored import KeyedTable


class InputError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``base_dir``."""
    return files.join_path(base_dir, f"{name}.parquet")


def open_keyed_table(spark: SparkSession, base_dir: str, name: str) -> KeyedTable:
    """Open a catalog table as a ``KeyedTable``. Link tables use all columns as a composite key."""
    columns = TABLE_SCHEMAS[name].names
    key_cols = ["id"] if "id" in columns else columns
    return KeyedTable(
        spark, files.join_path(base_dir, name), TABLE_SCHEMAS[name], key_cols
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raises if the table is missing."""
    if (
        name.startswith("db_")
        and (keyed_table := open_keyed_table(spark, data_dir, name)).commits()
    ):
        return keyed_table.read()
    path = table_path(data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return (
        df.dropna(subset="id")
        if name in RAW_TABLES and is_file_sink_table(spark, path)
        else df
    )


def is_file_sink_table(spark: SparkSession, path: str) -> bool:
    """Return whether the table is a streaming file sink, which exposes only committed batches."""
    return files.exists(spark, files.join_path(path, "_spark_metadata"))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validate_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise a single ``InputError`` listing all missing tables, missing columns and type mismatches.

    Reading with an explicit schema fills missing columns with nulls, so long jobs validate first.
    """
    errors = []
    for name in names:
        path = table_path(data_dir, name)
        if not files.exists(spark, path):
            errors.append(f"{path} is missing")
            continue
        actual_types = dict(spark.read.parquet(path).dtypes)
        errors += [
            f"{name}.{field.name} should be {field.dataType.simpleString()}"
            f" but is {actual_types.get(field.name, 'missing')}"
            for field in TABLE_SCHEMAS[name]
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
    if errors:
        raise InputError("; ".join(errors))
