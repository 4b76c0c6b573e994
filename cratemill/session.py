"""SparkSession setup and the default configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied only to keys that the cluster has not set. None of these settings affect results.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# For jobs that write a full catalog. Much of the data is hex strings, which Snappy cannot compress.
PARQUET_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def build_session(
    app_name: str = "cratemill", cores: int | None = None
) -> SparkSession:
    """Return the session configured by ``spark-submit``, or a local one if ``cores`` is set."""
    builder = SparkSession.builder.appName(app_name)
    if cores:
        builder = (
            builder.master(f"local[{cores}]")
            .config("spark.sql.shuffle.partitions", cores)
            .config("spark.ui.enabled", False)
            .config("spark.ui.showConsoleProgress", False)
            .config("spark.python.sql.dataFrameDebugging.enabled", False)
        )
    spark = builder.getOrCreate()
    _set_conf_defaults(spark, DEFAULT_SPARK_CONF)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, without overriding keys already set on the session."""
    applied_keys = _set_conf_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
