"""Assign records to weighted shards by rendezvous hashing, using only built-in Spark functions.

Each shard is scored from a hash of the record key and the shard id, and the highest score wins
(Thaler and Ravishankar, 1998; weighting by Schindelhauer and Schomaker, 2005). Scores are
independent across shards, so adding a shard only moves records into that shard, and removing one
only reassigns the records it held.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemill.llm.rows import pack_rows, row_hash, unpack_rows
from cratemill.operators.ranking import with_global_row_number


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for ``key``. Each shard receives keys in proportion to its weight.

    Keys are hashed as strings, so widening an integer column does not change assignments. Null is
    treated like any other key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        hash_value = F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12)
        score = -weight / F.ln((hash_value + 0.5) / 2.0**52)
        return F.struct(score.alias("score"), shard.alias("shard"))

    scores = F.zip_with(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()]), score_shard
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    df: DataFrame, weights: Mapping[int, float], *, key_column: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its contiguous zero-based position in the shard.

    Slots are ordered by key hash, so each shard is in a deterministic pseudo-random order. They are
    numbered over range partitions, so neither a shard nor a hot key bottlenecks on a single task.

    Rows with equal keys, including null, share a shard and get consecutive slots; duplicate rows
    are all kept. Only the key determines the shard, so null, empty and long texts need no special
    handling. Empty input returns an empty result. Result columns replace input columns of the same
    name.
    """
    key = F.col(key_column)
    sharded_df = pack_rows(
        df,
        shard=shard_for_key(key, weights),
        draw=F.xxhash64(key.cast("string")),
        content=row_hash(df),
        origin=F.spark_partition_id(),
    )
    numbered_df = with_global_row_number(
        sharded_df, ["shard", "draw", "content", "origin"], "number"
    )
    # Safe to broadcast: at most one row per entry in ``weights``.
    offsets_df = F.broadcast(
        numbered_df.groupBy("shard").agg(F.min("number").alias("first"))
    )
    slotted_df = numbered_df.join(offsets_df, "shard").withColumn(
        "slot", F.col("number") - F.col("first")
    )
    return unpack_rows(slotted_df, "shard", "slot")
