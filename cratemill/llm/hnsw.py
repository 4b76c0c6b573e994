"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered by descending level, so each layer holds a prefix of the nodes and node 0 is the
entry point. A layer is an adjacency matrix with one row of neighbour ids per node, padded with -1.
Searches and insertions are both batched so that NumPy can vectorise them.
"""

from typing import NamedTuple

import numpy as np

from cratemill.llm.arrays import concat_ranges, find_runs

_INSERTED_AT_ONCE, _EXPANDED_AT_ONCE = 128, 4

# Vector differences are computed in blocks that fit in the CPU cache.
_CACHE_BLOCK_BYTES = 96 * 1024

# Overflowing distances are clamped to this value, because infinity marks an empty slot.
_MAX_DISTANCE = np.finfo(float).max


class HnswGraph(NamedTuple):
    """An HNSW graph over distinct ``vectors``, with ``layers`` ordered from the base layer up."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return each query's ``beam`` approximate nearest nodes, nearest first, padded with -1."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            nodes = _search_layer(
                self.vectors, layer, queries, nodes, 1 if level else beam
            )
        return nodes


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
    """Build an HNSW graph that connects each vector to ``degree`` neighbours.

    ``vectors`` must be distinct and in random order. Each layer has ``1 / degree`` of the nodes of
    the layer below, and the base layer allows twice as many edges per node.
    """
    layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
    while len(layers[-1]) > degree:
        layers.append(np.full((len(layers[-1]) // degree, degree), -1, np.int32))
    inserted = 1
    while inserted < len(vectors):
        level_end = min(len(layer) for layer in layers if len(layer) > inserted)
        batch = np.arange(
            inserted,
            min(level_end, 2 * inserted, inserted + _INSERTED_AT_ONCE),
            dtype=np.int32,
        )
        candidates = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(layers):
            in_layer = len(layer) > inserted
            candidates = _search_layer(
                vectors, layer, vectors[batch], candidates, beam if in_layer else 1
            )
            if in_layer:
                _insert_nodes(vectors, layer, batch, candidates, degree)
        inserted += len(batch)
    return HnswGraph(vectors, layers)


def downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Downcast ``vectors`` to float32 if the cast is lossless and their squares stay in range.

    Graph construction is bound by memory bandwidth, and most embeddings originate as float32.
    """
    magnitudes = np.abs(vectors[vectors != 0])
    if ((magnitudes < 1e-10) | (magnitudes > 1e15)).any():
        return vectors
    downcast = vectors.astype(np.float32)
    return downcast if (downcast == vectors).all() else vectors


def squared_distances(
    vectors: np.ndarray, points: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to the nodes in its row of ``nodes``.

    Padding (-1) gets infinity. Arithmetic uses the wider dtype of ``vectors`` and ``points``.
    """
    valid_idx = np.flatnonzero(nodes >= 0)
    dtype = np.result_type(vectors, points)
    node_ids = nodes.take(valid_idx)
    rows = valid_idx // nodes.shape[1]
    squared = np.empty(len(valid_idx))
    block_size = max(1, _CACHE_BLOCK_BYTES // (vectors.shape[1] * dtype.itemsize))
    with np.errstate(over="ignore"):
        for start in range(0, len(valid_idx), block_size):
            block = slice(start, start + block_size)
            differences = vectors.take(node_ids[block], axis=0).astype(
                dtype, copy=False
            )
            differences -= points.take(rows[block], axis=0)
            squared[block] = np.einsum("ij,ij->i", differences, differences)
    distances = np.full(nodes.size, np.inf)
    distances[valid_idx] = np.minimum(squared, _MAX_DISTANCE)
    return distances.reshape(nodes.shape)


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Beam-search one layer until each query's ``beam`` nearest candidates are all expanded.

    Each candidate is packed into one integer so that a plain sort ranks them: the high bits of its
    distance, then its 1-based node id, then a flag bit that is set until it has been expanded.
    """
    beam_width = min(beam, len(layer))
    stride = len(layer) + 1
    payload_mask = 2 ** (stride.bit_length() + 1) - 1
    results = np.full((len(queries), beam_width), np.inf).view(np.int64)
    # Each query's first slot is a dummy that absorbs the writes for padding (-1).
    visited = np.zeros(len(queries) * stride, bool)
    active = np.arange(len(queries))
    candidates = results
    frontier = entry_points[:, None].copy()
    while len(active):
        # Mark the neighbour lists as visited one at a time, because they may share nodes.
        for neighbours in frontier.transpose(1, 0, 2):
            visited_idx = (active * stride + 1)[:, None] + neighbours
            np.putmask(neighbours, visited.take(visited_idx), -1)
            visited.put(visited_idx, True)
        new_nodes = frontier.reshape(len(active), -1)
        distances = squared_distances(vectors, queries[active], new_nodes).view(
            np.int64
        )
        candidates = np.hstack(
            [
                candidates,
                distances & ~payload_mask | ((new_nodes + 1) << 1 | (new_nodes >= 0)),
            ]
        )
        candidates.sort(kind="stable")
        candidates = candidates[:, :beam_width]
        unfinished = (candidates & 1).any(axis=1)
        results[active[~unfinished]] = candidates[~unfinished]
        active = active[unfinished]
        candidates = candidates[unfinished]
        frontier = layer.take(
            ((_pop_unexpanded(candidates) & payload_mask) >> 1) - 1, axis=0
        )
    return (((results & payload_mask) >> 1) - 1).astype(np.int32)


def _pop_unexpanded(candidates: np.ndarray) -> np.ndarray:
    """Return each row's nearest few unexpanded candidates, clearing their flag bits in place.

    A row with too few repeats its first candidate, whose neighbours are already visited by then.
    """
    pending = (candidates & 1).astype(bool)
    rows = np.arange(len(candidates))
    expanded = []
    for _ in range(min(_EXPANDED_AT_ONCE, candidates.shape[1])):
        nearest = rows, pending.argmax(axis=1)
        pending[nearest] = False
        candidates[nearest] &= ~1
        expanded.append(candidates[nearest])
    return np.stack(expanded, axis=1)


def _insert_nodes(
    vectors: np.ndarray,
    layer: np.ndarray,
    batch: np.ndarray,
    candidates: np.ndarray,
    degree: int,
) -> None:
    """Add bidirectional edges from ``batch`` nodes to selected ``candidates`` and to each other."""
    earlier_nodes = np.where(batch < batch[:, None], batch, -1)
    batch_neighbours = _sort_by_distance(vectors, batch, earlier_nodes)[0][:, :degree]
    selected = _select_diverse_neighbours(
        vectors, batch, np.hstack([candidates, batch_neighbours]), degree
    )
    layer[batch, : selected.shape[1]] = selected

    rows, columns = np.nonzero(selected >= 0)
    order = np.argsort(selected[rows, columns], kind="stable")
    targets = selected[rows, columns][order]
    sources = batch[rows][order]
    starts, counts = find_runs(targets)
    targets = targets[starts]
    max_degree = layer.shape[1]
    merged = np.hstack(
        [layer[targets], np.full((len(targets), counts.max()), -1, np.int32)]
    )
    degrees = (merged >= 0).sum(axis=1)
    merged[
        np.repeat(np.arange(len(targets)), counts), concat_ranges(degrees, counts)
    ] = sources
    for new_degree in np.unique((degrees + counts)[degrees + counts > max_degree]):
        to_prune = degrees + counts == new_degree
        merged[to_prune, :max_degree] = _select_diverse_neighbours(
            vectors, targets[to_prune], merged[to_prune, :new_degree], max_degree
        )
    layer[targets] = merged[:, :max_degree]


def _sort_by_distance(
    vectors: np.ndarray, base_nodes: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = squared_distances(vectors, vectors[base_nodes], nodes)
    order = np.argsort(distances, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(distances, order, 1)


def _select_diverse_neighbours(
    vectors: np.ndarray, base_nodes: np.ndarray, nodes: np.ndarray, count: int
) -> np.ndarray:
    """Select ``count`` neighbours for each base node from its row of ``nodes``.

    A node that is closer to an already selected neighbour than to the base node is pruned, and only
    used to fill leftover slots. This preserves the edges that lead out of a dense cluster.
    """
    nodes, distances = _sort_by_distance(vectors, base_nodes, nodes)
    with np.errstate(over="ignore", invalid="ignore"):
        differences = vectors.take(nodes, axis=0)
        differences -= vectors[base_nodes, None]
        # With the base node as origin, b is closer to a than to the origin iff 2 a.b > a.a.
        half_distances = (distances / 2).astype(differences.dtype)
        dominates = (
            differences @ differences.transpose(0, 2, 1) > half_distances[:, :, None]
        )
    pruned = nodes < 0
    for rank in range(nodes.shape[1] - 1):
        pruned[:, rank + 1 :] |= dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
    return np.take_along_axis(nodes, np.argsort(pruned, kind="stable")[:, :count], 1)
