"""Helpers for joining results computed on a few narrow columns back to the full input rows.

Input columns are packed into a single struct so their names cannot collide with intermediate
columns. A result column replaces an input column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemill.operators.skew import skew_join


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build a document join key from its id and content hash, to handle null or duplicate ids."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*content_columns).alias("content")
    )


def row_hash(df: DataFrame) -> Column:
    """Return a hash of all columns, for distinguishing rows and breaking ties deterministically.

    Spark's hash rejects maps and skips nulls, so values are hashed as strings (JSON for nested
    types), each paired with a null flag.
    """
    hash_inputs = [F.lit(0)]
    for name, dtype in df.dtypes:
        column = F.col(f"`{name.replace('`', '``')}`")
        is_nested = dtype.startswith(("array<", "map<", "struct<"))
        hash_inputs += column.isNull(), (
            F.to_json(column) if is_nested else column.cast("string")
        )
    return F.xxhash64(*hash_inputs)


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add ``extra_columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(c.alias(name) for name, c in extra_columns.items()),
    )


def unpack_rows(packed_df: DataFrame, *result_columns: str) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, followed by ``result_columns``."""
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in names), *result_columns
    )


def lookup_join(
    wide_df: DataFrame,
    lookup_df: DataFrame,
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join wide text rows to a materialized lookup table with at most one narrow row per ``key``.

    If ``lookup_df`` fits within the broadcast threshold, the texts are not shuffled. Otherwise they
    are shuffled once and never sorted, and skewed keys, such as a heavily duplicated text, are
    split across tasks. Skewed keys are detected in ``wide_df``, or in ``keys_like`` if given, which
    should be cheaper to scan.
    """
    return skew_join(wide_df, lookup_df, "key", how, keys_like=keys_like, wide=True)
