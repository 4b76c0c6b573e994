"""Test HNSW vector search against exact nearest neighbours computed with NumPy."""

import math

import numpy as np

from cratemill.llm import vector_search
from cratemill.llm.hnsw import build_graph, downcast_if_lossless
from cratemill.llm.vector_search import (
    build_index,
    search_index,
    tune_beam,
    filter_valid_vectors,
)
from cratemill.sources.literals import create_small_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, assert_scalable_plan, collect_tuples


def table(spark, rows):
    embeddings = create_small_dataframe(
        spark, "vec_id bigint, embedding array<double>", rows
    )
    return filter_valid_vectors(with_clashing_columns(embeddings.repartition(3)))


def find_exact_neighbours(matrix, query_ids, k):
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        nearest = [
            int(n) for n in np.argsort(distances, kind="stable") if n != query_id
        ][:k]
        yield from (
            (query_id, rank, n, float(distances[n]))
            for rank, n in enumerate(nearest, 1)
        )


def test_graph_is_layered_degree_bounded_and_navigable_across_clusters():
    rng = np.random.default_rng(0)
    centres = 100 * rng.normal(size=(12, 8))
    vectors = centres[rng.integers(12, size=1500)] + rng.normal(size=(1500, 8))
    graph = build_graph(vectors, degree=8, beam=32)

    assert [links.shape for links in graph.layers] == [
        (1500, 16),
        (187, 8),
        (23, 8),
        (2, 8),
    ]
    for links in graph.layers:
        assert links.max() < len(links)
        for node, neighbours in enumerate(links):
            assert (
                len({*neighbours[neighbours >= 0], node})
                == (neighbours >= 0).sum() + 1
                > 1
            )
    assert np.mean(graph.search(vectors, 16)[:, 0] == np.arange(1500)) >= 0.99


def test_recall_across_shards_and_query_blocks_with_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK_BYTES", 8000)
    matrix = np.random.default_rng(0).normal(size=(6000, 48))
    matrix[::3] = matrix[0]
    vectors = table(spark, enumerate(matrix.tolist()))
    index = build_index(vectors, shard_rows=2000)
    queries = vectors.filter("vec_id % 100 = 0")
    ground_truth = list(find_exact_neighbours(matrix, range(0, 6000, 100), 10))

    assert sorted(collect_tuples(index.selectExpr("explode(ids)"))) == list(
        zip(range(6000))
    )
    assert_same_rows(search_index(index, queries, 10, None), ground_truth)
    result_df = search_index(index, queries, 10, tune_beam(index, queries, 10))
    assert_scalable_plan(result_df)
    pairs = set(collect_tuples(result_df.select("query_id", "vec_id")))
    assert (
        np.mean(
            [(query_id, vec_id) in pairs for query_id, _, vec_id, _ in ground_truth]
        )
        >= 0.95
    )
    assert {vec_id for query_id, vec_id in pairs if query_id == 300} == set(
        range(0, 30, 3)
    )


def test_downcasts_to_float32_only_when_lossless():
    assert downcast_if_lossless(np.array([[0.5, 0.0, -3.0]])).dtype == np.float32
    for component in (0.1, 2.0**100, 2.0**-100):
        assert downcast_if_lossless(np.array([[0.5, component]])).dtype == np.float64


def test_single_precision_vectors_are_scored_in_double_precision(spark):
    matrix = (
        np.random.default_rng(0).normal(size=(300, 16)).astype(np.float32).astype(float)
    )
    vectors = table(spark, enumerate(matrix.tolist()))
    result_df = search_index(
        build_index(vectors), vectors.filter("vec_id % 100 = 0"), 10, 96
    )
    ground_truth = list(find_exact_neighbours(matrix, range(0, 300, 100), 10))
    np.testing.assert_allclose(
        sorted(collect_tuples(result_df)), ground_truth, rtol=1e-14
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (1, [9.0, 9.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (3, [1e30, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = table(spark, rows)
    assert_same_rows(
        search_index(
            build_index(vectors), vectors.filter("vec_id NOT IN (1, 2, 3)"), 10, 16
        ),
        [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 1e30)],
    )


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = table(spark, [])
    non_empty_df = table(spark, [(1, [1.0]), (2, [2.0])])
    for vectors, queries in [(empty_df, non_empty_df), (non_empty_df, empty_df)]:
        index = build_index(vectors)
        assert (
            search_index(index, queries, 10, tune_beam(index, queries, 10)).collect()
            == []
        )
