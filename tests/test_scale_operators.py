"""Test that skew-aware operators return the same results as their naive equivalents."""

import random
from collections import Counter
from contextlib import closing, nullcontext
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cratemill.operators.dedup import keep_first
from cratemill.operators.pairs import count_shared_groups
from cratemill.operators.ranking import with_global_row_number, running_total
from cratemill.operators.skew import IterativeSkewJoin, skew_join
from cratemill.operators.statistics import compute_profile
from cratemill.sources.literals import create_small_dataframe
from tests.support import (
    as_if_huge,
    assert_same_rows,
    get_physical_plan,
    settings,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with settings(spark, no_coalesce_conf):
        yield


def max_partition_size(df):
    return max(
        count for _, count in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    rows = (
        [("hot", 0)] * 200
        + [(None, 1)] * 50
        + [("lost", 2)] * 50
        + [(str(n), n) for n in range(40)]
    )
    facts_df = create_small_dataframe(spark, "key string, fact int", rows).repartition(
        5
    )
    lookup_df = create_small_dataframe(
        spark, "key string, note int", [("hot", 1), ("hot", 2), (None, 3), ("7", 4)]
    )
    with as_if_huge(spark):
        assert_same_rows(
            skew_join(facts_df, lookup_df, "key", how),
            facts_df.join(lookup_df, "key", how),
        )


@pytest.mark.parametrize(
    "payload", ["id", "0"], ids=["different rows", "identical rows"]
)
def test_hot_key_is_distributed_across_partitions(spark, payload):
    facts_df = spark.range(0, 3000, 1, 30).selectExpr(
        "'hot' AS key", f"{payload} AS fact"
    )
    with as_if_huge(spark):
        joined_df = skew_join(
            facts_df, create_small_dataframe(spark, "key string", [("hot",)]), "key"
        )
        assert max_partition_size(joined_df) < 1500


def test_wide_hot_key_rows_are_distributed_without_hashing_or_sorting(spark):
    facts_df = spark.range(0, 3000, 1, 30).selectExpr(
        "'hot' AS key", "map(id, id) AS unhashable"
    )
    with as_if_huge(spark):
        joined_df = skew_join(
            facts_df,
            create_small_dataframe(spark, "key string", [("hot",)]),
            "key",
            wide=True,
        )
        assert (
            joined_df.columns == facts_df.columns
            and "Sort" not in get_physical_plan(joined_df)
        )
        assert joined_df.count() == 3000 and max_partition_size(joined_df) < 1500


@pytest.mark.parametrize("key", ["if(id < 2000, 0, id)", "id"], ids=["a hub", "no hub"])
def test_iterative_join_shuffles_facts_once_and_refreshes_cache_on_change(spark, key):
    all_facts_df = spark.range(0, 3000, 1, 5).selectExpr(f"{key} AS key", "id AS fact")
    with as_if_huge(spark), closing(IterativeSkewJoin("key")) as join:
        for step, facts_df in enumerate(
            [all_facts_df, all_facts_df, all_facts_df.filter("fact % 2 = 0")], 1
        ):
            lookup_df = spark.range(0, 3000, step).toDF("key")
            joined_df = join(facts_df, lookup_df)
            plan_above_cache, cache_scan, _ = get_physical_plan(joined_df).partition(
                "InMemoryTableScan"
            )
            assert cache_scan and "Exchange" not in plan_above_cache
            assert_same_rows(joined_df, facts_df.join(lookup_df, "key"))
            assert max_partition_size(joined_df) < 1500


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full join"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_keep_first_requires_an_ordering(spark):
    with pytest.raises(ValueError, match="which came first"):
        keep_first(spark.range(1))


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    rows = [(n % 3, n) for n in range(500)]
    numbered_df = with_global_row_number(
        create_small_dataframe(spark, "a int, b int", rows), [F.desc("a"), "b"], "place"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)],
    )


def test_running_totals_span_partitions_and_reset_per_key(spark):
    sizes = {"hot": 400, None: 150, "rare": 2}
    rows = [(key, n, n % 5) for key, size in sizes.items() for n in range(size)]
    totals = [
        total
        for size in sizes.values()
        for total in accumulate(n % 5 for n in range(size))
    ]
    df = create_small_dataframe(spark, "key string, n int, amount int", rows)
    assert_same_rows(
        running_total(df, ["key"], ["n"], "amount", "total"),
        [(*row, total) for row, total in zip(rows, totals)],
    )


@pytest.mark.parametrize(
    "route", [nullcontext, as_if_huge], ids=["in memory", "distributed"]
)
@pytest.mark.parametrize("population", [True, False])
def test_profiles_match_numpy(spark, route, population):
    rng = random.Random(0)
    groups = {
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-12, 6) for _ in range(300)],
        "narrow": [1e6 + rng.random() for _ in range(300)],
        "tied": [rng.choice([-0.0, 0.0, 0.1, 5e-324]) for _ in range(100)],
        "constant": [0.1] * 70,
        "one value": [3.0] + [None] * 40,
        "no value": [None] * 40,
        "small": [1.0, 2.0],
        None: [float(n) for n in range(50)],
    }
    rows = [
        (key, value, 1 if key == "one value" else rng.choice([1, 1, 2, 5]))
        for key, values in groups.items()
        for value in values
    ]
    percentiles = (0, 1, 25, 50, 90, 100)

    def compute_expected_profile(key):
        expanded_values = [
            value for k, value, weight in rows if k == key for _ in range(weight)
        ]
        values = np.array([value for value in expanded_values if value is not None])
        if not values.size:
            return key, len(expanded_values), *[None] * 8
        stddev = (
            float(values.std(ddof=not population))
            if population or values.size > 1
            else None
        )
        quantiles = np.percentile(values, percentiles).tolist()
        return key, len(expanded_values), float(values.mean()), stddev, *quantiles

    df = create_small_dataframe(
        spark, "key string, x double, times int", rows
    ).repartition(5)
    with route(spark):
        actual = collect_tuples(
            compute_profile(
                df,
                ["key"],
                ["x"],
                percentiles=percentiles,
                population=population,
                weight="times",
            )
        )
    assert_same_rows(actual, map(compute_expected_profile, groups))
    assert [row[3] for row in actual if row[0] == "constant"] == [0.0]


def test_large_weights_are_not_expanded_into_rows(spark):
    rows = [("g", 1.0, 10**12), ("g", 2.0, 1), ("g", 4.0, 10**12)]
    df = create_small_dataframe(spark, "key string, x double, times long", rows)
    profile_df = compute_profile(df, ["key"], ["x"], weight="times").select(
        "n", "x_25", "x_50", "x_75"
    )
    assert collect_tuples(profile_df) == [(2 * 10**12 + 1, 1.0, 2.0, 4.0)]


@pytest.mark.parametrize(
    "route", [nullcontext, as_if_huge], ids=["whole groups", "tiles"]
)
def test_shared_group_counts_match_brute_force(spark, route):
    rng = random.Random(0)
    groups = [rng.sample(range(40), size) for size in (1, 2, 3, 4, 4, 5, 7, 7, 40)] + [
        [1, 2]
    ] * 30
    rows = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    expected = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    with route(spark):
        pairs_df = count_shared_groups(
            create_small_dataframe(spark, "song int, artist int", rows),
            "song",
            "artist",
        )
        actual = collect_tuples(pairs_df.groupBy("low", "high").sum("groups"))
    assert {(low, high): count for low, high, count in actual} == expected
