"""Row numbers and running totals over orderings too large for a single partition.

Rows are range-partitioned by the sort order, which balances partitions for any data distribution.
Each partition is processed independently, then offset by the total of the preceding partitions.
The partitioned rows are materialized first, because recomputation could pick different boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratemill.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Add a global row number starting at 1, sorted by ``order_by``, which must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() & {2**_ROW_BITS - 1} AS _row",
        )
    )
    # Collects only one count per partition to the driver, regardless of the number of rows.
    partition_sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return partitioned.withColumn(
        output_column, F.expr(f"array({offsets_sql})[_slice] + _row")
    ).drop("_slice", "_row")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_column`` per key.

    ``order_by`` must be unique within each key.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_part", F.struct(*keys, "_slice"))
    )
    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        partitioned.groupBy("_part", *keys, "_slice")
        .agg(F.sum(value_column).alias("_sum"))
        .select(
            "_part", (F.sum("_sum").over(offset_window) - F.col("_sum")).alias("_start")
        )
    )
    local_total = F.sum(value_column).over(
        Window.partitionBy("_part").orderBy(*order_by)
    )
    totals = partitioned.join(offsets, "_part").withColumn(
        output_column, F.col("_start") + local_total
    )
    return totals.select(*df.columns, output_column)
