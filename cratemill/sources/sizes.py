"""Size estimates that use input file statistics and so do not trigger a Spark job."""

from pyspark.sql import DataFrame

# Below this input size, the overhead of an extra stage outweighs the gain in parallelism.
_MIN_REPARTITION_BYTES = 256 * 1024


def get_input_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of all tables that ``df`` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def inputs_fit_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the broadcast join threshold."""
    return get_input_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, assumed no larger than its inputs, is within the broadcast threshold.

    Spark's own estimate accounts for column pruning, but multiplies the sizes of joined tables.
    """
    if inputs_fit_broadcast(df):
        return True
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by high-cardinality ``key_cols`` if the scan alone might leave cores idle.

    Intended for data that is small on disk but about to be parsed or exploded. Inputs large
    enough to give every core a full split are never shuffled.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        _MIN_REPARTITION_BYTES
        < get_input_bytes(df)
        < cores * _get_sql_conf(df).filesMaxPartitionBytes()
    ):
        return df.repartition(cores, *key_cols)
    return df


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
