"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicates are
distributed evenly. The index is an ordinary table with one row of flat arrays per shard. It is
never reshuffled: each block of queries is broadcast to a single scan of the index, and the
per-shard results are merged with a top-k before and after a shuffle.
"""

import logging
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemill.llm.arrays import offsets, concat_ranges
from cratemill.llm.hnsw import (
    HnswGraph,
    build_graph,
    downcast_if_lossless,
    squared_distances,
)
from cratemill.operators.dedup import keep_first, top_n_per_key
from cratemill.operators.graph import IterationLimitError
from cratemill.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_count,
    materialize_with,
)

log = logging.getLogger(__name__)

# Target size of each broadcast block of queries. The block count follows from their total size.
QUERY_BLOCK_BYTES = 32 * 1024**2

_QUERIES_PER_BATCH = 512

# Node ``i`` maps to ``copies[i]`` entries of ``ids``. ``neighbours`` concatenates all the layers.
_INDEX_SCHEMA = """shard int, dimensions int, ids array<bigint>, copies array<bigint>,
    vectors array<double>, layer_nodes array<bigint>, layer_widths array<bigint>,
    neighbours array<int>"""


def filter_valid_vectors(
    rows: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return the ``vec_id`` and ``vector`` of rows that are valid for indexing or search.

    Drops null ids and vectors that are null, empty, all zero, or contain a null or non-finite
    component. Deduplicates by id, keeping the smallest vector. All other columns are dropped.
    """
    vectors = rows.select(
        F.col(id_column).cast("bigint").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return keep_first(vectors.filter(is_valid), ["vec_id"], ["vector"])


def build_index(
    vectors: DataFrame, *, shard_rows: int = 8192, degree: int = 16, beam: int = 64
) -> DataFrame:
    """Build and materialize an index with about ``shard_rows`` vectors per shard.

    ``vectors`` must come from ``filter_valid_vectors``. Each inserted node is linked to ``degree``
    of the ``beam`` nearest candidates found. Duplicate vectors within a shard share a node.
    Vectors of different dimensions get separate graphs.
    """
    materialized, num_vectors = materialize_with_count(vectors)
    num_shards = max(1, math.ceil(num_vectors / shard_rows))
    sharded = materialized.withColumns(
        {
            "shard": F.pmod(F.hash("vec_id"), F.lit(num_shards)),
            "dimensions": F.size("vector"),
        }
    )

    def index_shard(rows: pa.Table) -> pa.Table:
        return _build_shard_index(rows, degree, beam)

    by_shard = sharded.repartitionById(num_shards, "shard").groupBy(
        "shard", "dimensions"
    )
    index = materialize(by_shard.applyInArrow(index_shard, _INDEX_SCHEMA))
    release_materialized(materialized)
    return index


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam: int | None
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query.

    ``queries`` must come from ``filter_valid_vectors``. Each graph is searched with a beam width of
    ``beam``; ``None`` runs an exact brute-force search. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact distance as ``score``.

    Results exclude the query's own id and vectors of other dimensions. Ties are broken by smaller
    id. If there are fewer than ``k`` candidates, all are returned. If either input is empty, so is
    the result.
    """
    queries, num_values = materialize_with(queries, F.sum(F.size("vector") + 1))
    num_blocks = max(1, math.ceil(8 * (num_values or 0) / QUERY_BLOCK_BYTES))
    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    results = [
        _search_block(index, queries.filter(block_id == i), k, beam)
        for i in range(num_blocks)
    ]
    release_materialized(queries)
    return reduce(DataFrame.union, results)


def tune_beam(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    probes: int = 100,
) -> int:
    """Double the beam width until recall against brute force reaches ``recall``, and return it.

    Recall is measured against the whole index on ``probes`` queries, sampled by hash. Raises
    ``IterationLimitError`` if a beam as wide as the largest graph still misses the target.
    """
    sample = materialize(queries.orderBy(F.xxhash64("vec_id")).limit(probes))

    def collect_neighbours(beam: int | None) -> set[tuple[int, int]]:
        return set(
            search_index(index, sample, k, beam).select("query_id", "vec_id").collect()
        )

    ground_truth, beam = collect_neighbours(None), max(96, 4 * k)
    while (num_hits := len(ground_truth & collect_neighbours(beam))) < recall * len(
        ground_truth
    ):
        if index.filter(F.col("layer_nodes")[0] > beam).isEmpty():
            raise IterationLimitError(
                f"the graphs lead to only {num_hits} of {len(ground_truth)} neighbours"
            )
        beam *= 2
    log.info(
        "a beam of %d finds %d of %d true neighbours", beam, num_hits, len(ground_truth)
    )
    return beam


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _build_shard_index(rows: pa.Table, degree: int, beam: int) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    matrix = _to_matrix(rows["vector"].combine_chunks())
    vectors, inverse = np.unique(matrix, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(vectors))
    graph = build_graph(downcast_if_lossless(vectors[permutation]), degree, beam)
    node_ids = np.argsort(permutation)[inverse]
    array_columns = {
        "ids": ids[np.lexsort([ids, node_ids])],
        "copies": np.bincount(node_ids),
        "vectors": vectors[permutation].ravel(),
        "layer_nodes": [len(layer) for layer in graph.layers],
        "layer_widths": [layer.shape[1] for layer in graph.layers],
        "neighbours": np.concatenate(graph.layers, axis=None),
    }
    key_columns = {name: rows[name][:1] for name in ("shard", "dimensions")}
    return pa.table(
        key_columns | {name: [values] for name, values in array_columns.items()}
    )


def _search_block(
    index: DataFrame, queries: DataFrame, k: int, beam: int | None
) -> DataFrame:
    broadcast_queries = index.sparkSession.sparkContext.broadcast(queries.toArrow())
    shard_results = index.mapInArrow(
        lambda batches: _search_shards(batches, broadcast_queries.value, k, beam),
        "query_id bigint, vec_id bigint, score double",
    )
    top_k = top_n_per_key(shard_results, ["query_id"], ["score", "vec_id"], k, "rank")
    results = materialize(top_k.select("query_id", "rank", "vec_id", "score"))
    broadcast_queries.destroy()
    return results


def _search_shards(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, k: int, beam: int | None
) -> Iterator[pa.RecordBatch]:
    array_columns = (
        "ids",
        "copies",
        "vectors",
        "layer_nodes",
        "layer_widths",
        "neighbours",
    )
    query_dims = pc.list_value_length(queries["vector"])
    for batch in batches:
        for row in range(len(batch)):
            shard = _Shard(
                *(batch[name][row].values.to_numpy() for name in array_columns)
            )
            matching_queries = queries.filter(
                pc.equal(query_dims, batch["dimensions"][row])
            ).combine_chunks()
            for query_batch in filter(
                len, matching_queries.to_batches(_QUERIES_PER_BATCH)
            ):
                yield shard.search(query_batch, k, beam)


class _Shard:
    """A searchable HNSW graph backed by one row of the index."""

    def __init__(self, *arrays: np.ndarray):
        self._ids, self._copies, vectors, layer_sizes, layer_widths, neighbours = arrays
        layers = np.split(neighbours, np.cumsum(layer_sizes * layer_widths)[:-1])
        self._graph = HnswGraph(
            downcast_if_lossless(vectors.reshape(layer_sizes[0], -1)),
            [layer.reshape(-1, width) for layer, width in zip(layers, layer_widths)],
        )

    def search(
        self, queries: pa.RecordBatch, k: int, beam: int | None
    ) -> pa.RecordBatch:
        """Return each query's ``k`` nearest ids in this shard, with double-precision distances."""
        query_vectors = _to_matrix(queries["vector"])
        id_offsets = offsets(self._copies)
        results = []
        if beam is None:
            candidates = [np.arange(len(self._copies))] * len(query_vectors)
        else:
            candidates = self._graph.search(
                downcast_if_lossless(query_vectors), max(beam, k + 1)
            )
        for query_id, query_vector, nodes in zip(
            queries["vec_id"].to_numpy(), query_vectors, candidates
        ):
            nodes = nodes[nodes >= 0]
            squared_dists = squared_distances(
                self._graph.vectors, query_vector[None], nodes[None]
            )[0]
            # Only a node's k smallest ids are needed, plus one in case the query is among them.
            ids_per_node = np.minimum(self._copies[nodes], k + 1)
            ids = self._ids[concat_ranges(id_offsets[nodes], ids_per_node)]
            scores = np.sqrt(squared_dists).repeat(ids_per_node)
            order = np.lexsort([ids, scores])
            top_k = order[ids[order] != query_id][:k]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
        columns = list(map(np.concatenate, zip(*results)))
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])
