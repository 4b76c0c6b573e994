"""Tests that sources meet their targets and each document's copy count is its expected value rounded up or down."""

import math
import random
from collections import Counter, defaultdict

import pytest

from cratemill.llm import mixing
from cratemill.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.llm.brute_force import compute_capped_targets, words_of
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df
from tests.support import as_if_huge, assert_same_rows, collect_tuples

DOC_COUNTS_BY_SOURCE = {"a": 900, "b": 300, "c": 4, "d": 150, "e": 60, None: 200}
ROWS = [
    (doc_id, "word " * random.Random(doc_id).randint(1, 200), source)
    for doc_id, source in enumerate(Counter(DOC_COUNTS_BY_SOURCE).elements())
]


def test_targets_are_capped_and_met_within_one_document(spark):
    with as_if_huge(spark):
        plan = plan_mix(
            create_documents_df(spark, ROWS), cyclic_weights([1, 2, 3])
        ).collect()
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in ROWS:
        sizes[source] += len(words_of(text))
    for row in plan:
        rows_by_source[row.source].append(row)
    targets = compute_capped_targets(
        sizes, dict(zip(DOC_COUNTS_BY_SOURCE, [1, 2, 3] * 2)), sizes.total(), 3
    )

    assert [source for source in sizes if targets[source] == 3 * sizes[source]] == [
        "c",
        "e",
        None,
    ]
    for source, rows in rows_by_source.items():
        rate = targets[source] / sizes[source]
        assert rows[0].source_size == sizes[source]
        assert rows[0].target == pytest.approx(targets[source])
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.copies * row.size for row in rows) - targets[source]) <= 200


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_mix(num_partitions, seed):
        docs = create_documents_df(spark, ROWS, num_partitions)
        weights = named_weights({"a": 1, None: 1})
        return sorted(
            collect_tuples(
                mix_sources(docs, weights, budget=0.5, seed=seed).drop("text")
            )
        )

    baseline = collect_mix(1, seed=0)
    assert {source for _, source in baseline} == {"a", None}
    assert baseline == collect_mix(7, seed=0) != collect_mix(7, seed=1)


def test_edge_case_rows_are_unchanged_and_match_planned_counts(odd_docs):
    plan = plan_mix(odd_docs, cyclic_weights([1, 2, 3])).collect()
    assert_same_rows(
        [(row.key.id, row.size, row.source) for row in plan],
        [
            (doc_id, len(words_of(text)), source)
            for doc_id, text, source in EDGE_CASE_ROWS
        ],
    )
    mixed_df = mix_sources(odd_docs, cyclic_weights([1, 2, 3]))
    assert mixed_df.columns == odd_docs.columns
    assert set(collect_tuples(mixed_df)) <= set(collect_tuples(odd_docs))
    assert_same_rows(
        mixed_df.select("doc_id", "source"),
        [(row.key.id, row.source) for row in plan for _ in range(row.copies)],
    )


def test_meets_target_with_heavily_duplicated_row(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COPIES_PER_LOT", 7)
    rows = [(0, "one two", "a")] * 100 + [(n, "three four", "b") for n in range(1, 201)]
    with as_if_huge(spark):
        mixed_df = mix_sources(create_documents_df(spark, rows), cyclic_weights([1]))
        source_partitions = collect_tuples(
            mixed_df.selectExpr("source", "spark_partition_id()")
        )
    assert Counter(source for source, _ in source_partitions) == {"a": 150, "b": 150}
    assert (
        len(
            {
                partition_id
                for source, partition_id in source_partitions
                if source == "a"
            }
        )
        > 1
    )


def test_rows_differing_only_in_extra_columns_are_not_merged(spark):
    docs = spark.range(4).selectExpr(
        "1L AS doc_id",
        "'same words' AS text",
        "'a' AS source",
        "if(id = 0, 'x', NULL) AS left",
        "if(id = 1, 'x', NULL) AS rest",
        "map('n', greatest(id, 1)) AS repeated",
    )
    mixed_df = mix_sources(docs, cyclic_weights([1]), budget=2)
    assert sorted(map(repr, mixed_df.collect())) == sorted(
        map(repr, 2 * docs.collect())
    )


def test_returns_no_rows_when_corpus_has_no_words(spark, no_docs):
    for docs in (no_docs, create_documents_df(spark, [(1, None, "a"), (2, "", None)])):
        assert mix_sources(docs, cyclic_weights([1])).count() == 0


def test_resamples_small_sources_until_within_tolerance(spark):
    rows = [
        (30 * s + n, "word " * (10 + 7 * n), f"{s:02}")
        for s in range(12)
        for n in range(30)
    ]

    def compute_relative_errors(tolerance):
        plan_df = plan_mix(
            create_documents_df(spark, rows),
            cyclic_weights([1, 3, 7]),
            tolerance=tolerance,
        )
        assert plan_df.filter("abs(copies - target / source_size) >= 1").isEmpty()
        by_source = plan_df.selectExpr(
            "source", "size * copies / target AS share"
        ).groupBy("source")
        return {
            source: abs(share - 1)
            for source, share in collect_tuples(by_source.sum("share"))
        }

    initial_errors = compute_relative_errors(float("inf"))
    resampled_errors = compute_relative_errors(0.01)
    assert max(resampled_errors.values()) <= 0.01 < max(initial_errors.values())
    assert all(
        resampled_errors[s] == pytest.approx(error)
        for s, error in initial_errors.items()
        if error <= 0.01
    )
