"""Salted joins for skewed data, where one key (e.g. a prolific artist) may dominate the rows."""

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemill.sources.sizes import (
    fits_broadcast,
    inputs_fit_broadcast,
    get_shuffle_partitions,
)

# A key with more rows than this is salted into buckets (shards) of about this size.
ROWS_PER_SHARD = 100_000

# Caps the salting: splitting a key gains nothing below 1/N of a task's average row count.
_SALT_BUCKETS_PER_TASK = 4

# Expected number of sampled rows per full salt bucket when estimating key sizes.
_SAMPLES_PER_SALT_BUCKET = 100

# Iterative jobs join the same table in every iteration; caching avoids resampling it.
_salt_counts_cache: WeakKeyDictionary[DataFrame, dict[tuple, dict[int, int]]] = (
    WeakKeyDictionary()
)


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    wide: bool = False,
) -> DataFrame:
    """Compute ``facts.join(lookup, key, how)`` without sending a hot key to a single task.

    ``lookup`` is broadcast if it fits the session's broadcast threshold. Otherwise each hot key of
    ``facts`` is salted, and its ``lookup`` rows are replicated to every salt bucket.
    ``keys_like`` is a table with the same hot keys that is cheaper to scan than ``facts``.
    Set ``wide`` for large rows, such as documents, to avoid hashing or sorting them.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the copied rows of the lookup side"
        )
    keys = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    salt_counts = not inputs_fit_broadcast(facts) and _get_salt_counts(
        facts if keys_like is None else keys_like, keys
    )
    if salt_counts:
        facts = _add_salt(facts, keys, salt_counts, [] if wide else facts.columns)
        lookup = _replicate_per_salt(lookup, keys, salt_counts)
    salt_cols = ["_shard"] if salt_counts else []
    return facts.join(
        lookup.hint("shuffle_hash") if wide else lookup, keys + salt_cols, how
    ).drop(*salt_cols)


class IterativeSkewJoin:
    """An inner ``skew_join`` for iterative jobs that shuffles materialized ``facts`` only once.

    The shuffled rows are persisted on executor disks until a different ``facts`` is passed or
    ``close`` is called. Partitions on a lost executor are recomputed from the materialized table.
    """

    def __init__(self, key: str):
        self._keys = [key]
        self._facts = None
        self._placed = None

    def __call__(self, facts: DataFrame, lookup: DataFrame) -> DataFrame:
        if fits_broadcast(lookup) or inputs_fit_broadcast(facts):
            return skew_join(facts, lookup, self._keys)
        salt_counts = _get_salt_counts(facts, self._keys)
        salted_keys = [*self._keys, "_shard"]
        if facts is not self._facts:
            self.close()
            salted = _add_salt(facts, self._keys, salt_counts, facts.columns)
            partitioned = salted.repartition(
                get_shuffle_partitions(facts), *salted_keys
            ).sortWithinPartitions(*salted_keys)
            self._facts, self._placed = facts, partitioned.persist(
                StorageLevel.DISK_ONLY
            )
            # Spark only knows the partitioning of a cached DataFrame once it is materialized.
            self._placed.count()
        return self._placed.join(
            _replicate_per_salt(lookup, self._keys, salt_counts), salted_keys
        ).drop("_shard")

    def close(self) -> None:
        """Unpersist the shuffled rows."""
        if self._placed is not None:
            self._placed.unpersist()
        self._facts = self._placed = None


def hot_key_shards(df: DataFrame, keys: list[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    Key sizes are estimated from a sample. They only affect partitioning, never the join result.
    The result includes every hot key with over a quarter of a task's average row count.
    """
    fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / ROWS_PER_SHARD)
    samples_per_bucket = fraction * ROWS_PER_SHARD
    key_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(F.xxhash64(*keys)).count()
    )
    max_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df)
    hot_keys = (
        key_counts.filter(F.col("count") > samples_per_bucket)
        .orderBy(F.desc("count"))
        .take(max_buckets)
    )
    return {
        key_hash: min(max_buckets, math.ceil(count / samples_per_bucket))
        for key_hash, count in hot_keys
    }


def _get_salt_counts(df: DataFrame, keys: list[str]) -> dict[int, int]:
    cached = _salt_counts_cache.setdefault(df, {})
    if tuple(keys) not in cached:
        cached[tuple(keys)] = hot_key_shards(df, keys)
    return cached[tuple(keys)]


def _add_salt(
    df: DataFrame, keys: list[str], salt_counts: dict[int, int], hash_cols: list[str]
) -> DataFrame:
    """Add the salt column ``_shard``, hashed from each row's partition id and ``hash_cols``."""
    # The partition id spreads out identical rows. Unlike a random salt, it is deterministic, so a
    # retried task assigns every row to the same bucket.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *hash_cols), F.col("_shards")
    ).cast("int")
    return (
        _with_salt_count(df, keys, salt_counts)
        .withColumn("_shard", salt)
        .drop("_shards")
    )


def _replicate_per_salt(
    df: DataFrame, keys: list[str], salt_counts: dict[int, int]
) -> DataFrame:
    """Replicate each row once per salt value (``_shard``) of its key."""
    salt = F.expr("explode(sequence(0, _shards - 1))")
    return (
        _with_salt_count(df, keys, salt_counts)
        .withColumn("_shard", salt)
        .drop("_shards")
    )


def _with_salt_count(
    df: DataFrame, keys: list[str], salt_counts: dict[int, int]
) -> DataFrame:
    if not salt_counts:
        return df.withColumn("_shards", F.lit(1))
    values_sql = ", ".join(
        f"({key_hash}L, {count})" for key_hash, count in salt_counts.items()
    )
    hot_keys = F.broadcast(
        df.sparkSession.sql(f"VALUES {values_sql} AS hot(_hash, _shards)")
    )
    joined = df.withColumn("_hash", F.xxhash64(*keys)).join(hot_keys, "_hash", "left")
    return joined.drop("_hash").fillna(1, "_shards")
