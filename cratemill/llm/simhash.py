"""Near-duplicate detection using SimHash (Charikar, 2002) and a range join on bit counts.

Each fingerprint is embedded as a 32-dimensional point, with one coordinate for the number of set
bits in each two-bit segment. Flipping a bit changes one coordinate by at most one, so the Manhattan
distance between two points is a lower bound on the Hamming distance between their fingerprints.

Points within distance ``d`` differ in at most ``d`` coordinates. If the axes are partitioned across
``d + 1`` grids, two such points therefore share a cell in at least one grid. Oversized cells are
split recursively on their unused axes, which adapts the grids both to the corpus size and to large
groups of near-duplicates. Within a cell, candidate pairs are filtered by the Manhattan bound and
then by exact Hamming distance, and each task emits only a spanning forest of the matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cratemill.llm.arrays import find_runs
from cratemill.llm.rows import (
    document_key,
    lookup_join,
    pack_rows,
    row_hash,
    unpack_rows,
)
from cratemill.llm.tasks import chunked_text_udf, align_batches_to_keys
from cratemill.llm.words import Words
from cratemill.operators.dedup import keep_first
from cratemill.operators.graph import connected_components
from cratemill.operators.skew import skew_join
from cratemill.sources.scratch import materialize, materialize_with_count
from cratemill.sources.sizes import get_shuffle_partitions

# Cells with more points than this are split.
CELL_POINTS = 1024

# Above this distance, each grid has too few axes to be selective.
MAX_DISTANCE = 7

_NUM_SEGMENTS = 32
_SEGMENT_LOW_BIT_MASK = 0x5555555555555555
_SHINGLE_SEED = 42
_SHINGLES_PER_BATCH = 100_000
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words return 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return chunked_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def find_spanning_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``src``, ``dst`` edges spanning each component of distinct ``fingerprint`` values.

    Two fingerprints are adjacent if their Hamming distance is at most ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    cells_df = _assign_grid_cells(fingerprints_df.select("fingerprint"), max_distance)
    partitioned_df = cells_df.repartition(
        get_shuffle_partitions(cells_df), "grid", "cell"
    )
    sorted_df = partitioned_df.sortWithinPartitions("grid", "cell").withColumn(
        "point", _unary_embedding()
    )
    return sorted_df.mapInArrow(
        partial(_find_edges_in_cells, max_distance), "src bigint, dst bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Grouping is transitive. Identical fingerprints are deduplicated before the search.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Long texts are
    not truncated. Duplicate rows are all returned. ``component_id`` is null only if every id in the
    group is null. Empty input returns an empty result, and other input columns are ignored.
    """
    fingerprints_df, groups_df = _group(
        docs, shingle_words, max_distance, id_column, text_column
    )
    components_df = materialize(
        groups_df.selectExpr("fingerprint", "key.id AS component_id")
    )
    labelled_df = skew_join(
        fingerprints_df.selectExpr("key.id", "fingerprint"),
        components_df,
        "fingerprint",
    )
    return labelled_df.select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each group from ``find_near_duplicate_groups``.

    Ties between duplicate rows, or rows with equal or null ids in a group, are broken by hash.
    """
    _, groups_df = _group(docs, shingle_words, max_distance, id_column, text_column)
    canonical_keys_df = materialize(groups_df.filter("leads").select("key"))
    # Match the materialized key type exactly so the join can reuse the deduplication shuffle.
    key = document_key(id_column, text_column).cast(
        canonical_keys_df.schema["key"].dataType
    )
    deduped_df = keep_first(
        pack_rows(docs, key=key, content=row_hash(docs)), ["key"], ["content"]
    )
    return unpack_rows(
        lookup_join(deduped_df, canonical_keys_df, "inner", keys_like=canonical_keys_df)
    )


def _group(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and a mapping of fingerprint to canonical row ``key``."""
    fingerprints_df = materialize(
        docs.select(
            document_key(id_column, text_column).alias("key"),
            fingerprint(F.col(text_column), shingle_words).alias("fingerprint"),
        )
    )
    min_key = F.min(F.struct(F.col("key.id").isNull().alias("unnamed"), "key"))
    points_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(min_key.alias("first"))
    )
    nodes_df = points_df.withColumnRenamed("fingerprint", "node")
    labelled_df = materialize(
        connected_components(nodes_df, find_spanning_edges(points_df, max_distance))
    )
    canonical_df = labelled_df.groupBy("label").agg(F.min("first").alias("leader"))
    groups_df = skew_join(labelled_df, canonical_df, "label")
    return fingerprints_df, groups_df.selectExpr(
        "node AS fingerprint", "leader.key", "first = leader AS leads"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(texts, lower=True)
    starts, ends, text_indices = words.windows(shingle_words)
    hashes = np.empty(len(starts), "<u8")
    for offset in range(0, len(starts), _SHINGLES_PER_BATCH):
        chunk = slice(offset, offset + _SHINGLES_PER_BATCH)
        shingles = words.phrases(starts[chunk], ends[chunk])
        hashes[chunk] = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
        )
    byte_histograms = (
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in byte_histograms])
    majority_bits = (
        2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _unary_embedding() -> Column:
    """Encode the bit count of each ``fingerprint`` segment in unary: 00, 01 or 11.

    With this encoding, a point fits in a long and Manhattan distance equals Hamming distance.
    """
    low, high = (
        f"(shiftright(fingerprint, {bit}) & {_SEGMENT_LOW_BIT_MASK}L)" for bit in (0, 1)
    )
    return F.expr(f"{low} | {high} | shiftleft({low} & {high}, 1)")


def _refine_grid(grid: str, max_distance: int) -> Column:
    """Return subgrids that each add a subset of the unused axes to the segment bitmask ``grid``."""
    num_subgrids = max_distance + 1
    axes = f"transform(sequence(0, {_NUM_SEGMENTS - 1}), segment -> shiftleft(3L, 2 * segment))"
    unused_axes = f"filter({axes}, axis -> axis & {grid} = 0)"
    assigned_axes = (
        f"filter({unused_axes}, (axis, place) -> place % {num_subgrids} = share)"
    )
    subgrid = f"aggregate({assigned_axes}, {grid}, (mask, axis) -> mask | axis)"
    return F.expr(f"transform(sequence(0, {num_subgrids - 1}), share -> {subgrid})")


def _assign_grid_cells(points_df: DataFrame, max_distance: int) -> DataFrame:
    """Assign each ``fingerprint`` to one ``cell`` per ``grid``, splitting oversized cells."""
    (initial_grids,) = (
        points_df.sparkSession.range(1).select(_refine_grid("0L", max_distance)).first()
    )
    pending_df = points_df.withColumn(
        "finer", F.lit(initial_grids).cast("array<bigint>")
    )
    finished_dfs = []
    is_splittable = _NUM_SEGMENTS - F.bit_count("grid") / 2 > max_distance
    while True:
        assigned_df = pending_df.select("fingerprint", F.explode("finer").alias("grid"))
        assigned_df = assigned_df.withColumn(
            "cell", _unary_embedding().bitwiseAND(F.col("grid"))
        )
        cell_sizes_df = assigned_df.groupBy("grid", "cell").count()
        oversized_df, num_oversized = materialize_with_count(
            cell_sizes_df.filter((F.col("count") > CELL_POINTS) & is_splittable).select(
                "grid", "cell", _refine_grid("grid", max_distance).alias("finer")
            )
        )
        if num_oversized == 0:
            return reduce(DataFrame.unionByName, finished_dfs, assigned_df)
        pending_df = materialize(
            skew_join(assigned_df, oversized_df, ["grid", "cell"], "left")
        )
        finished_dfs.append(pending_df.filter("finer IS NULL").drop("finer"))


def _find_edges_in_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each cell, one row offset at a time, and yield a spanning forest."""
    for batch in align_batches_to_keys(batches, ["grid", "cell"]):
        points = batch["point"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        starts, sizes = find_runs(batch["grid"].to_numpy(), batch["cell"].to_numpy())
        rows = np.arange(len(batch))
        cell_ends = np.repeat(starts + sizes, sizes)
        for offset in range(1, sizes.max()):
            rows = rows[rows + offset < cell_ends[rows]]
            candidates = rows[_hamming_distances(points, rows, offset) <= max_distance]
            matches = candidates[
                _hamming_distances(fingerprints, candidates, offset) <= max_distance
            ]
            roots = _union_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
        )


def _hamming_distances(values: np.ndarray, rows: np.ndarray, offset: int) -> np.ndarray:
    return np.bitwise_count((values[rows] ^ values[rows + offset]).view(np.uint64))


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the sets of each ``src``, ``dst`` pair in a fully path-compressed union-find forest."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        roots[np.maximum(src, dst)] = np.minimum(src, dst)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
