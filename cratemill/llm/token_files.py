"""Store token ids in compressed files that support random access by document.

Each document is one frame of a ``seekable`` file. A frame holds the token ids followed by the
end-of-document id, as little-endian unsigned integers: two bytes if the vocabulary fits, otherwise
four. The file's ``note`` metadata holds that width, the number of documents with a null id (which
come first), and the remaining document ids, all as 64-bit integers. The ``manifest.parquet`` table
lists the files in document order.

Each task attempt writes to unique file names, and Spark commits the manifest last, so orphaned
files from a lost executor are never read.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemill.llm.arrays import offsets, find_runs
from cratemill.llm.encoding import Encoder
from cratemill.llm.seekable import DamagedFileError, FrameReader, FrameWriter
from cratemill.llm.tasks import chunk_batches, broadcast_per_worker
from cratemill.operators.ranking import running_total
from cratemill.sources import files
from cratemill.sources.scratch import materialize
from cratemill.sources.sizes import get_shuffle_partitions
from cratemill.sources.tables import table_path

_MANIFEST_SCHEMA = """part int, number int, file string, first_id bigint, last_id bigint, n_docs bigint,
    n_tokens bigint"""
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_READ_BATCH_BYTES = 2 * 1024**2


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int = 0,
    file_text_bytes: int = 256 * 1024**2,
    level: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, write them to ``folder`` in integer id order, and return the manifest.

    ``tokenizer_path`` points to a ``tokenizers`` library definition on the driver. Each output file
    covers about ``file_text_bytes`` of text. The manifest lists each ``file`` with its global token
    offset ``start``, ``n_tokens``, ``n_docs``, ``first_id`` and ``last_id``. ``folder`` must be
    accessible to Arrow from the executors and must not already contain a manifest.

    Null and empty texts are encoded as just ``end_id``, and long texts are not truncated. Null ids
    sort first. Rows with duplicate ids are all written, ordered by text hash. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    manifest_path = table_path(folder, "manifest")
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files")
    encoder = broadcast_per_worker(
        spark, Path(tokenizer_path).read_text(encoding="utf-8"), Encoder
    )
    texts_df = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.xxhash64(text_column).alias("content"),
        F.spark_partition_id().alias("origin"),
        F.col(text_column).alias("text"),
    )
    sort_columns = ("doc_id", "content", "origin")
    sorted_df = texts_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    write = partial(
        _write_file, files.qualify_path(spark, folder), encoder, end_id, level
    )
    written_df = sorted_df.select(
        "doc_id", "text", F.spark_partition_id().alias("part")
    ).mapInArrow(partial(_write_files, write, file_text_bytes), _MANIFEST_SCHEMA)
    entries_df = materialize(written_df.withColumn("folder", F.lit(folder)))
    cumulative_df = running_total(
        entries_df, ["folder"], ["part", "number"], "n_tokens", "end"
    )
    manifest_df = cumulative_df.selectExpr(
        "file", "end - n_tokens AS start", "n_tokens", "n_docs", "first_id", "last_id"
    )
    manifest_df.write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or decompress only the frames for ``doc_ids``.

    Returns ``doc_id``, the global token offset ``start``, ``n_tokens``, and the token ``ids`` as
    little-endian unsigned 32-bit integers. The read fails if a frame's checksum does not match.
    """
    manifest_df = spark.read.parquet(table_path(folder, "manifest"))
    wanted = None if doc_ids is None else sorted(doc_ids)
    read = partial(_read_files, files.qualify_path(spark, folder), wanted)
    partitioned_df = manifest_df.repartitionByRange(
        get_shuffle_partitions(manifest_df), "start"
    )
    return partitioned_df.mapInArrow(read, _DOCUMENTS_SCHEMA)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_files(
    write: Callable, file_text_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_file_chunks(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        total_bytes = 0
        while chunk is not None:
            yield chunk
            total_bytes += chunk.nbytes
            chunk = next(chunks, None) if total_bytes < file_text_bytes else None

    chunks = chunk_batches(batches, min(_READ_BATCH_BYTES, file_text_bytes))
    for file_index, first_chunk in enumerate(chunks):
        file_key = {
            "part": first_chunk["part"][:1],
            "number": pa.array([file_index], pa.int32()),
        }
        name = f"tokens-{first_chunk['part'][0].as_py():07}-{file_index:04}-{uuid4().hex}.zst"
        yield pa.record_batch(file_key | write(name, iter_file_chunks(first_chunk)))


def _write_file(
    folder: str,
    encoder: Callable[[], Encoder],
    end_id: int,
    level: int,
    name: str,
    batches: Iterable[pa.RecordBatch],
) -> dict[str, pa.Array]:
    token_width = 2 if max(encoder().largest_id, end_id) < 2**16 else 4
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    doc_id_chunks, n_docs, n_tokens = [], 0, 0
    with file_system.open_output_stream(f"{path}/{name}", compression=None) as sink:
        writer = FrameWriter(sink, level)
        for batch in batches:
            token_ids, starts = encoder().encode(batch["text"])
            terminated_ids = np.insert(
                token_ids.astype(f"<u{token_width}"), starts[1:], end_id
            )
            writer.add(
                terminated_ids[a:b].tobytes()
                for a, b in pairwise(starts + np.arange(len(starts)))
            )
            doc_id_chunks.append(batch["doc_id"].drop_null().to_numpy().copy())
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(terminated_ids)
        non_null_ids = np.concatenate(doc_id_chunks)
        writer.finish(
            np.append([token_width, n_docs - len(non_null_ids)], non_null_ids)
            .astype("<i8")
            .tobytes()
        )
    first_id, last_id = non_null_ids[[0, -1]] if len(non_null_ids) else (None, None)
    stats = {
        "first_id": first_id,
        "last_id": last_id,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }
    return {"file": pa.array([name])} | {
        k: pa.array([v], pa.int64()) for k, v in stats.items()
    }


def _read_files(
    folder: str, wanted: list[int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        if wanted is None or _any_id_in_range(
            wanted, entry["first_id"], entry["last_id"]
        ):
            with file_system.open_input_file(f"{path}/{entry['file']}") as source:
                yield from _read_file(FrameReader(source), entry, wanted)


def _any_id_in_range(
    wanted: list[int], first_id: int | None, last_id: int | None
) -> bool:
    return first_id is not None and bisect_left(wanted, first_id) < bisect_right(
        wanted, last_id
    )


def _read_file(
    reader: FrameReader, entry: dict, wanted: list[int] | None
) -> Iterator[pa.RecordBatch]:
    (token_width, n_null_ids), non_null_ids = np.split(
        np.frombuffer(reader.note, "<i8"), [2]
    )
    n_tokens = reader.sizes // token_width
    if n_tokens.sum() != entry["n_tokens"]:
        raise DamagedFileError(
            f"the seek table of {entry['file']} does not match the manifest"
        )
    doc_metadata = pa.record_batch(
        {
            "doc_id": pa.concat_arrays(
                [pa.nulls(n_null_ids, pa.int64()), pa.array(non_null_ids)]
            ),
            "start": entry["start"] + offsets(n_tokens)[:-1],
            "n_tokens": n_tokens,
        }
    )
    frame_indices = np.arange(len(doc_metadata))
    if wanted is not None:
        frame_indices = frame_indices[n_null_ids:][np.isin(non_null_ids, wanted)]
    for start, count in zip(
        *find_runs(offsets(4 * n_tokens[frame_indices])[:-1] // _READ_BATCH_BYTES)
    ):
        batch_indices = frame_indices[start : start + count]
        token_arrays = (
            np.frombuffer(reader.read(index), f"<u{token_width}")
            for index in batch_indices
        )
        token_ids = pa.array(
            [values.astype("<u4").tobytes() for values in token_arrays]
        )
        yield doc_metadata.take(batch_indices).append_column("ids", token_ids)
