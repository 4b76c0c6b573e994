"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns that define arrival order, most significant first. ``run`` numbers merged crawl runs,
# ``seq`` rows or responses, ``file_id`` CSV files, and ``position`` the rows of a response or file.
ARRIVAL_COLUMNS = ("run", "seq", "file_id", "position")


def arrival_order(df: DataFrame) -> list[str]:
    """Return the columns that sort ``df`` by arrival, since a DataFrame has no inherent row order."""
    order_cols = [name for name in ARRIVAL_COLUMNS if name in df.columns]
    if not order_cols:
        raise ValueError(f"rows need one of {ARRIVAL_COLUMNS} to tell which came first")
    return order_cols


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark applies the row number filter both before and after the shuffle (``WindowGroupLimit``), so
    each input task shuffles at most ``n`` rows per key, however skewed the key is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def keep_first(
    df: DataFrame,
    keys: Sequence[str] = ("id",),
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (arrival order by default)."""
    return top_n_per_key(df, keys, order_by or arrival_order(df), 1, "_copy").drop(
        "_copy"
    )
