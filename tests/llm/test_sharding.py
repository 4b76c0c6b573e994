"""Tests that shard sizes follow their weights and resharding moves only the necessary records."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cratemill.llm.sharding import assign_shards, uniform_shard_weights, shard_for_key
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


def assign_shards_by_layout(spark, *layouts):
    return collect_tuples(
        spark.range(40_000).select(*(shard_for_key(F.col("id"), w) for w in layouts))
    )


def assert_contiguous_slots(sharded_df):
    shard_slots = sorted(collect_tuples(sharded_df.select("shard", "slot")))
    sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(
        shard for (shard,) in assign_shards_by_layout(spark, {3: 1, 10: 2.5, 11: 0.5})
    )
    assert sizes == pytest.approx({3: 10_000, 10: 25_000, 11: 5_000}, rel=0.04)


def test_records_move_only_to_added_shard_or_from_removed_shard(spark):
    weights_without_shard_3 = {shard: 1 for shard in range(8) if shard != 3}
    rows = assign_shards_by_layout(
        spark,
        uniform_shard_weights(8),
        uniform_shard_weights(9),
        weights_without_shard_3,
    )
    moved_to = [after_add for before, after_add, _ in rows if after_add != before]
    assert set(moved_to) == {8} and len(moved_to) == pytest.approx(
        len(rows) / 9, rel=0.05
    )
    assert {before for before, _, after_remove in rows if after_remove != before} == {3}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    records_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "id % 7 AS value"
    )
    sharded_df = assign_shards(records_df, uniform_shard_weights(8))
    assert_contiguous_slots(sharded_df)
    assert_same_rows(
        sharded_df, assign_shards(records_df.repartition(11), uniform_shard_weights(8))
    )
    assert "Python" not in get_physical_plan(sharded_df)


def test_preserves_columns_and_colocates_equal_keys_for_edge_case_rows(odd_docs):
    input_df = odd_docs.withColumns(
        {"SLOT": F.lit("old"), "tags": F.create_map(F.lit(1), F.lit(2))}
    )
    sharded_df = assign_shards(input_df, uniform_shard_weights(4))
    assert sharded_df.columns == [*odd_docs.columns, "tags", "shard", "slot"]
    assert_same_rows(sharded_df.drop("tags", "shard", "slot"), odd_docs)
    assert_contiguous_slots(sharded_df)
    assignments = set(collect_tuples(sharded_df.select("doc_id", "shard")))
    assert len(assignments) == len(dict(assignments))


def test_handles_empty_input_and_rejects_invalid_weights(no_docs):
    assert assign_shards(no_docs, uniform_shard_weights(2)).collect() == []
    for weights in ({}, {0: 0}, {0: float("nan")}):
        with pytest.raises(ValueError):
            assign_shards(no_docs, weights)
