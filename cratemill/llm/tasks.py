"""Helpers for running Arrow functions in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cratemill.llm.arrays import offsets, find_runs

Data = TypeVar("Data")
Built = TypeVar("Built")

# Bytes of text processed per chunk, sized so that the derived arrays fit in the CPU cache.
CHUNK_BYTES = 512 * 1024


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of about ``chunk_bytes``, never splitting a text."""
    byte_offsets = offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    for start, length in zip(*find_runs(byte_offsets[:-1] // chunk_bytes)):
        yield slice(int(start), int(start + length))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` of data in the ``text`` column."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk]


def chunked_text_udf(
    func: Callable[..., pa.Array | np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks. Its first argument must be text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns[0])
        ]
        arrays = [pa.array(result).cast(arrow_type) for result in results]
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_chunks, return_type)


def align_batches_to_keys(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that all rows with the same key are in one batch."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts, _ = find_runs(*(rows[key].to_numpy() for key in keys))
        if starts[-1]:
            yield rows[: starts[-1]]
        pending = rows[starts[-1] :]
    if pending is not None:
        yield pending


def broadcast_per_worker(
    spark: SparkSession, data: Data, factory: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Broadcast bounded ``data`` and return a getter that caches ``factory(data)`` per process."""
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_build
