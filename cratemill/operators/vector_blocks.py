"""NumPy and Arrow kernels that nearest-neighbour search tasks run on blocks of points."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_NEIGHBOUR_COLUMNS = ["id", "neighbour", "distance"]

# Each segment is randomly split into blocks this many times, as any split separates some neighbours.
_SPLITS_PER_SEGMENT = 6


def find_nearest_neighbours(
    queries: pa.Table, points: pa.Table, k: int, decimals: int | None
) -> pa.Table:
    """Return a row for each query's ``k`` nearest points, breaking ties by the smaller id."""
    if not (len(queries) and len(points)):
        return pa.table(
            [queries["id"][:0], points["id"][:0], np.empty(0)], _NEIGHBOUR_COLUMNS
        )
    points = points.sort_by("id")
    query_vectors = _to_matrix(queries)
    point_vectors = _to_matrix(points)

    # A matrix product is fast but imprecise for close points, so it only selects candidates.
    sq_norm_sums = np.add.outer(
        (query_vectors**2).sum(axis=1), (point_vectors**2).sum(axis=1)
    )
    approx_sq_distances = sq_norm_sums - 2 * query_vectors @ point_vectors.T
    kth = min(k, len(point_vectors)) - 1
    tolerance = 1e-6 * np.sqrt(sq_norm_sums.max()) + (
        0 if decimals is None else 10.0**-decimals
    )
    radius = (
        np.sqrt(np.abs(np.partition(approx_sq_distances, kth, axis=1)[:, [kth]]))
        + tolerance
    )
    query_idx, point_idx = np.nonzero(approx_sq_distances <= radius**2)

    distances = np.linalg.norm(
        query_vectors[query_idx] - point_vectors[point_idx], axis=1
    )
    if decimals is not None:
        distances = distances.round(decimals)
    ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    top_k = np.lexsort((point_idx, distances, query_idx))[ranks < k]
    ids = queries["id"].take(query_idx[top_k]), points["id"].take(point_idx[top_k])
    return pa.table([*ids, distances[top_k]], _NEIGHBOUR_COLUMNS)


def find_probe_neighbours(
    batches: Batches, probes: pa.Table, k: int, block_size: int
) -> Batches:
    """Yield each probe's exact ``k`` nearest points, scanning ``block_size`` points at a time."""
    top_k = find_nearest_neighbours(probes, probes[:0], k, None)
    for batch in batches:
        for start in range(0, len(batch), block_size):
            block_top_k = find_nearest_neighbours(
                probes, pa.table(batch[start : start + block_size]), k, None
            )
            candidates = pa.concat_tables([top_k, block_top_k])
            candidates = candidates.sort_by(
                [("id", "ascending"), ("distance", "ascending")]
            )
            ids = candidates["id"].to_numpy()
            top_k = candidates.filter(
                np.arange(len(ids)) - np.searchsorted(ids, ids) < k
            )
    yield from top_k.to_batches()


def compute_curve_boundaries(
    sample: pa.Table, curves: Sequence[int], num_partitions: int
) -> np.ndarray:
    """Return range partition boundaries that evenly split ``sample`` over the concatenated curves."""
    if not len(sample):
        return np.empty(0, "S1")
    curve_keys = np.sort(
        np.concatenate([_encode_curve_keys(sample, curve) for curve in curves])
    )
    return curve_keys[np.arange(1, num_partitions) * len(curve_keys) // num_partitions]


def assign_curve_positions(
    batches: Batches, curves: Sequence[int], boundaries: np.ndarray
) -> Batches:
    """Emit each point once per curve, with its sort key ``place`` and range partition ``part``."""
    for batch in filter(len, batches):
        for curve in curves:
            curve_keys = _encode_curve_keys(pa.table(batch), curve)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * curve_keys.itemsize
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(curve_keys.tobytes())]
            key_array = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
            partition_ids = pa.array(
                np.searchsorted(boundaries, curve_keys), pa.int32()
            )
            yield batch.append_column("place", key_array).append_column(
                "part", partition_ids
            )


def search_curve_segments(
    batches: Batches, segment_size: int, block_size: int, k: int, seed: int
) -> Batches:
    """Yield each point's neighbours within its segment, buffering about two segments at a time."""
    buffered = None
    for batch in batches:
        buffered = (
            pa.concat_tables([buffered, pa.table(batch)])
            if buffered
            else pa.table(batch)
        )
        while len(buffered) >= 2 * segment_size:
            yield _find_nearest_in_segment(buffered[:segment_size], block_size, k, seed)
            buffered = buffered[segment_size:]
    if buffered:
        yield _find_nearest_in_segment(buffered, block_size, k, seed)


def _encode_curve_keys(points: pa.Table, curve: int) -> np.ndarray:
    """Encode each point as a binary key that sorts by curve, then Z-order position, then id."""
    vectors = _to_matrix(points)
    rng = np.random.default_rng(curve)
    num_rows, num_dims = vectors.shape
    rotation = np.linalg.qr(rng.normal(size=(num_dims, num_dims))).Q
    rotated = vectors @ rotation + rng.normal(scale=0.3, size=num_dims)
    # tanh spreads standardized values about uniformly over the grid, and 32 bits per dimension
    # still distinguish points that outliers have compressed into a narrow range.
    grid = ((np.tanh(0.85 * rotated) + 1) / 2 * (2**32 - 1)).astype(">u4")
    bits = np.unpackbits(grid.view(np.uint8)).reshape(num_rows, num_dims, 32)
    interleaved = np.packbits(bits.transpose(0, 2, 1).reshape(num_rows, -1), axis=1)
    id_bytes = points["id"].to_numpy().astype(">i8").view(np.uint8).reshape(num_rows, 8)
    key_bytes = np.hstack(
        [np.full((num_rows, 1), curve, np.uint8), interleaved, id_bytes]
    )
    return key_bytes.view(f"S{key_bytes.shape[1]}").ravel()


def _find_nearest_in_segment(
    segment: pa.Table, block_size: int, k: int, seed: int
) -> pa.RecordBatch:
    # Deduplicate by id: a segment that spans two curves can contain the same point twice.
    ids, first_idx = np.unique(segment["id"].to_numpy(), return_index=True)
    vectors = _to_matrix(segment)[first_idx]
    k = min(k, len(ids) - 1)
    rng = np.random.default_rng([seed, segment["part"][0].as_py()])
    nearest = np.full((len(ids), k), -1)
    distances = np.full((len(ids), k), np.nan)
    for _ in range(_SPLITS_PER_SEGMENT if len(ids) > block_size else 1):
        for rows in _split_into_blocks(vectors, block_size, rng):
            candidates = rows[_find_nearest_in_block(vectors[rows], k)]
            candidate_dists = np.linalg.norm(
                vectors[candidates] - vectors[rows, None], axis=2
            )
            # NaN sorts last, so it marks both unfilled slots and duplicate candidates.
            candidate_dists[
                (candidates[:, :, None] == nearest[rows, None]).any(axis=2)
            ] = np.nan
            candidates = np.hstack([candidates, nearest[rows]])
            candidate_dists = np.hstack([candidate_dists, distances[rows]])
            top_k = np.argsort(candidate_dists, axis=1, kind="stable")[:, :k]
            nearest[rows] = np.take_along_axis(candidates, top_k, axis=1)
            distances[rows] = np.take_along_axis(candidate_dists, top_k, axis=1)

    offsets = np.arange(len(ids) + 1, dtype=np.int32) * k
    list_arrays = [
        pa.ListArray.from_arrays(offsets, matrix.ravel())
        for matrix in (ids[nearest], distances)
    ]
    return pa.record_batch([ids, *list_arrays], _NEIGHBOUR_COLUMNS)


def _split_into_blocks(
    vectors: np.ndarray, block_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield blocks of at most ``block_size`` row indices, built as a random projection tree.

    Each split halves the rows along the line through two randomly chosen points.
    """
    stack = [np.arange(len(vectors))]
    while stack:
        rows = stack.pop()
        if len(rows) <= block_size:
            yield rows
            continue
        pivot_a, pivot_b = vectors[rng.choice(rows, 2, replace=False)]
        mid = len(rows) // 2
        order = np.argpartition(
            np.einsum("ij,j->i", vectors[rows], pivot_a - pivot_b), mid
        )
        stack += rows[order[:mid]], rows[order[mid:]]


def _find_nearest_in_block(vectors: np.ndarray, k: int) -> np.ndarray:
    centred = (vectors - np.median(vectors, axis=0)).astype(np.float32)
    scores = centred @ (-2 * centred.T)
    scores += (centred**2).sum(axis=1)

    rows = np.arange(len(vectors))
    neighbours = [rows]
    for _ in range(k):
        scores[rows, neighbours[-1]] = np.inf
        neighbours.append(scores.argmin(axis=1))
    return np.stack(neighbours, axis=1)[:, 1:]


def _to_matrix(points: pa.Table) -> np.ndarray:
    return (
        points["vector"].combine_chunks().flatten().to_numpy().reshape(len(points), -1)
    )
