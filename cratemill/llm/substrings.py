"""Remove repeated passages using relative Lempel-Ziv parsing, with the corpus as its own reference.

Factorizing every document against every reference block would be quadratic. Blocks are therefore
partitioned by content, so that each part of a document can have long matches in only one block:

1. A *window* is a span of the minimum match length. Its *anchor* is the smallest hash of the short
   phrases it contains (winnowing; Schleimer, Wilkerson and Aiken, 2003), so equal windows have
   equal anchors. Consecutive windows with the same anchor form an *excerpt*.
2. An excerpt with a unique anchor cannot match anything, so its text is never shuffled.
3. Exact duplicate excerpts are counted before the shuffle. Each is a single factor that references
   another copy.
4. Distinct excerpts are grouped by anchor into blocks, indexed, and greedily factorized against
   their block. Long factors, and long matches across factor boundaries, are the repeated spans.

If an anchor is skewed, with many distinct excerpts as is typical of near-duplicates, its excerpts
are split into a few pieces with longer anchors. Most pieces are then exact duplicates or have a
rare anchor, and only the rest are split again. The longest anchor covers a whole window, so block
size does not grow with the corpus. Hashes are used only for partitioning; matching compares the
actual words.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemill.llm.arrays import (
    merge_spans,
    segment_ids,
    concat_ranges,
    find_runs,
    splitmix64,
    to_struct_array,
)
from cratemill.llm.lempel_ziv import ReferenceBlock
from cratemill.llm.rows import document_key, lookup_join, pack_rows, unpack_rows
from cratemill.llm.tasks import chunk_batches, chunked_text_udf, align_batches_to_keys
from cratemill.llm.words import SPANS_SCHEMA, Words
from cratemill.operators.skew import skew_join
from cratemill.session import preferring
from cratemill.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_count,
)
from cratemill.sources.sizes import get_shuffle_partitions

# If an anchor has more distinct excerpts than this, they are split into pieces with longer anchors.
EXCERPTS_PER_ANCHOR = 1000

# Every step is materialized, so shuffle files can be removed without awaiting garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_EXCERPTS_PER_BATCH = 20_000
_RESULT_SCHEMA = f"struct<n_words: bigint, n_removed: bigint, removed_spans: {SPANS_SCHEMA}, kept_text: string>"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` to each document.

    Text is split on ASCII whitespace and compared without normalization. A word is removed if it is
    part of a sequence of ``min_words`` words that also occurs at another position in the input,
    including in the same document. All occurrences are removed, along with their trailing
    whitespace; the remaining text keeps its formatting.

    Null texts have no words and stay null, empty texts stay empty, and long texts are not
    truncated. Duplicate rows count as repeats of each other. Rows with equal or null ids are
    distinguished by their text. Empty input returns an empty result. Result columns replace input
    columns of the same name.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("key"), F.col(text_column).alias("text"))
    with preferring(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        spans = _find_repeated_spans(texts, min_words)
    result = chunked_text_udf(_remove_spans, _RESULT_SCHEMA)(
        F.col("row")[text_column], "spans"
    )
    cleaned = lookup_join(pack_rows(docs, key=key), spans, keys_like=texts).select(
        "row", result.alias("result")
    )
    return unpack_rows(
        cleaned.select("row", "result.*"), *cleaned.schema["result"].dataType.names
    )


def _anchor_lengths(min_words: int) -> list[int]:
    """Return the anchor phrase length, in words, for the initial pass and each later split."""
    # Shorter phrases would repeat by chance, and longer ones would produce more excerpts.
    lengths = [max(1, 2 * min_words // 5)]
    while lengths[-1] < min_words:
        lengths.append(min_words - (min_words - lengths[-1]) // 3)
    return lengths


def _find_shared_anchor_locations(
    texts: DataFrame, min_words: int, phrase_words: int
) -> DataFrame:
    """Return the locations of excerpts whose ``anchor`` occurs more than once."""
    schema = _schema_with_key(texts, "first_word int, end_word int, anchor bigint")
    locations = materialize(
        texts.mapInArrow(partial(_find_excerpts, min_words, phrase_words), schema)
    )
    shared_anchors = materialize(
        locations.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    shared_locations = materialize(
        skew_join(locations, shared_anchors, "anchor", "left_semi")
    )
    release_materialized(locations)
    release_materialized(shared_anchors)
    return shared_locations


def _extract_distinct_excerpts(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Extract the excerpt ``text`` at each of ``locations`` and deduplicate the results."""
    location = F.struct("first_word", "end_word", "anchor")
    locations_by_key = locations.groupBy("key").agg(
        F.collect_set(location).alias("places")
    )
    schema = _schema_with_key(texts, "first_word int, anchor bigint, text string")
    excerpts = materialize(
        lookup_join(texts, locations_by_key, "inner").mapInArrow(
            _extract_excerpt_texts, schema
        )
    )
    distinct_excerpts = _collapse_copies(
        excerpts.withColumn("copied", F.lit(False)), "anchor", "text"
    )
    release_materialized(excerpts)
    return distinct_excerpts


def _collapse_copies(excerpts: DataFrame, *content: str) -> DataFrame:
    """Deduplicate excerpts, flagging duplicates as ``copied``. Only unique ones keep a location."""
    key = F.struct(*(F.min(f"key.{field}").alias(field) for field in ("id", "content")))
    deduped = excerpts.groupBy(*content).agg(
        F.expr("count(*) > 1 OR some(copied) AS copied"),
        key.alias("key"),
        F.min("first_word").alias("first_word"),
    )
    return materialize(deduped)


def _find_duplicate_excerpt_spans(
    locations: DataFrame, distinct_excerpts: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Return the ``locations`` of duplicated excerpts, avoiding a skewed join on their text."""
    unique_locations = distinct_excerpts.filter("NOT copied").select(
        "key", "first_word"
    )
    duplicates = skew_join(
        locations,
        unique_locations,
        unique_locations.columns,
        "left_anti",
        keys_like=keys_like,
    )
    return duplicates.select("key", "first_word", "end_word")


def _find_repeated_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the word ``spans`` to remove for each ``key``. Spans may overlap."""
    initial_length, *longer_lengths = _anchor_lengths(min_words)
    locations = _find_shared_anchor_locations(texts, min_words, initial_length)
    excerpts = _extract_distinct_excerpts(texts, locations)
    duplicate_spans = [_find_duplicate_excerpt_spans(locations, excerpts, locations)]
    blocks = []
    intermediates = [locations, excerpts]
    for phrase_words in longer_lengths:
        anchor_counts = excerpts.groupBy("anchor").count()
        skewed_anchors, num_skewed = materialize_with_count(
            anchor_counts.filter(F.col("count") > EXCERPTS_PER_ANCHOR).select("anchor")
        )
        intermediates.append(skewed_anchors)
        if not num_skewed:
            break
        blocks.append(skew_join(excerpts, skewed_anchors, "anchor", "left_anti"))
        skewed_excerpts = skew_join(excerpts, skewed_anchors, "anchor", "left_semi")
        sub_excerpts = _split_excerpts(skewed_excerpts, min_words, phrase_words)
        excerpts = _collapse_copies(sub_excerpts, "anchor", "text")
        duplicate_spans.append(
            _find_duplicate_excerpt_spans(
                sub_excerpts.filter("NOT copied"), excerpts, locations
            )
        )
        intermediates += sub_excerpts, excerpts

    all_excerpts = reduce(DataFrame.unionByName, blocks, excerpts)
    sorted_excerpts = all_excerpts.repartition(
        get_shuffle_partitions(texts), "anchor"
    ).sortWithinPartitions("anchor")
    factor_spans = sorted_excerpts.mapInArrow(
        partial(_factorize_excerpts, min_words),
        _schema_with_key(texts, "first_word int, end_word int"),
    )
    all_spans = reduce(DataFrame.union, duplicate_spans, factor_spans)
    span = F.struct("first_word", "end_word")
    spans = materialize(
        all_spans.groupBy("key").agg(F.collect_set(span).alias("spans"))
    )
    for df in intermediates:
        release_materialized(df)
    return spans


def _split_excerpts(
    excerpts: DataFrame, min_words: int, phrase_words: int
) -> DataFrame:
    """Split excerpts using ``phrase_words``-word anchors. Each window ends up in one piece."""
    columns_ddl = (
        "first_word int, end_word int, anchor bigint, copied boolean, text string"
    )
    split_batches = partial(_split_excerpt_batches, min_words, phrase_words)
    return materialize(
        excerpts.mapInArrow(split_batches, _schema_with_key(excerpts, columns_ddl))
    )


def _schema_with_key(rows: DataFrame, columns_ddl: str) -> str:
    return f"key {rows.schema['key'].dataType.simpleString()}, {columns_ddl}"


def _find_excerpts(
    min_words: int, phrase_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = Words(batch["text"])
        if not (words.counts >= min_words).any():
            continue
        text_indices, starts, ends, anchors = _winnow(words, min_words, phrase_words)
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "first_word": (starts - words.first[text_indices]).astype(np.int32),
                "end_word": (ends - words.first[text_indices]).astype(np.int32),
                "anchor": anchors,
            }
        )


def _split_excerpt_batches(
    min_words: int, phrase_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = Words(batch["text"])
        excerpt_indices, starts, ends, anchors = _winnow(words, min_words, phrase_words)
        word_offsets = (
            batch["first_word"].to_numpy()[excerpt_indices]
            - words.first[excerpt_indices]
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(excerpt_indices),
                "first_word": (starts + word_offsets).astype(np.int32),
                "end_word": (ends + word_offsets).astype(np.int32),
                "anchor": anchors,
                "copied": batch["copied"].take(excerpt_indices),
                "text": pa.array(words.phrases(starts, ends)).view(pa.string()),
            }
        )


def _winnow(words: Words, min_words: int, phrase_words: int) -> tuple[np.ndarray, ...]:
    """Return each excerpt's text index, batch-wide start and end word offsets, and anchor."""
    window_counts = np.maximum(words.counts - min_words + 1, 0)
    phrase_hashes = splitmix64(
        _sliding_reduce(words.hashes(), phrase_words, _extend_hash)
    ).view(np.int64)
    window_starts = concat_ranges(words.first[:-1], window_counts)
    text_indices = segment_ids(window_counts)
    anchors = _sliding_reduce(phrase_hashes, min_words - phrase_words + 1, np.minimum)[
        window_starts
    ]
    # An excerpt also ends when the window slides past an occurrence of its anchor. This keeps equal
    # windows, as found in periodic text, out of the same excerpt.
    starts_at_anchor = phrase_hashes[window_starts] == anchors
    run_starts, run_lengths = find_runs(
        text_indices, anchors, np.cumsum(starts_at_anchor) - starts_at_anchor
    )
    starts = window_starts[run_starts]
    return (
        text_indices[run_starts],
        starts,
        starts + run_lengths + min_words - 1,
        anchors[run_starts],
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: np.ufunc) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``."""
    num_windows = len(values) - width + 1
    acc = values[:num_windows]
    for offset in range(1, width):
        acc = combine(acc, values[offset : offset + num_windows])
    return acc


def _extend_hash(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    return phrase * np.uint64(0x9E3779B97F4A7C15) + word


def _extract_excerpt_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = Words(batch["text"])
        locations = batch["places"].flatten()
        starts, ends = words.from_spans(batch["places"])
        for offset in range(0, len(locations), _EXCERPTS_PER_BATCH):
            chunk = slice(offset, offset + _EXCERPTS_PER_BATCH)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(words.owner[starts[chunk]]),
                    "first_word": locations.field("first_word")[chunk],
                    "anchor": locations.field("anchor")[chunk],
                    "text": pa.array(words.phrases(starts[chunk], ends[chunk])).view(
                        pa.string()
                    ),
                }
            )


def _factorize_excerpts(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans within each excerpt that has no exact duplicate."""
    for excerpts in align_batches_to_keys(chunk_batches(batches), ["anchor"]):
        unique_rows = ~excerpts["copied"].to_numpy(zero_copy_only=False)
        run_starts, run_lengths = find_runs(excerpts["anchor"].to_numpy())
        # Only excerpts that share an anchor with one being factorized can serve as its reference.
        is_needed = np.repeat(
            np.logical_or.reduceat(unique_rows, run_starts), run_lengths
        )
        excerpts = excerpts.filter(is_needed)
        unique_rows = np.flatnonzero(unique_rows[is_needed])
        if not len(unique_rows):
            continue
        block = ReferenceBlock(excerpts["text"])
        starts, ends = block.repeated_spans(unique_rows, min_words)
        excerpt_indices = np.searchsorted(block.starts, starts, "right") - 1
        word_offsets = (excerpts["first_word"].to_numpy() - block.starts)[
            excerpt_indices
        ]
        yield pa.record_batch(
            {
                "key": excerpts["key"].take(excerpt_indices),
                "first_word": (starts + word_offsets).astype(np.int32),
                "end_word": (ends + word_offsets).astype(np.int32),
            }
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    starts, ends = merge_spans(*words.from_spans(spans))
    text_indices = np.searchsorted(words.first, starts, "right") - 1
    text_ends = words.text_starts[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[text_indices]
    )

    fragments = [[] for _ in range(len(texts))]
    cursors = words.text_starts.tolist()
    for text_index, byte_start, byte_end in zip(
        text_indices.tolist(), words.starts[starts].tolist(), byte_ends.tolist()
    ):
        fragments[text_index].append(words.data[cursors[text_index] : byte_start])
        cursors[text_index] = byte_end
    kept_texts = [
        b"".join([*parts, words.data[a:b]])
        for parts, a, b in zip(fragments, cursors, text_ends)
    ]
    null_mask = texts.is_null().to_numpy(zero_copy_only=False)
    return to_struct_array(
        n_words=words.counts,
        n_removed=np.bincount(text_indices, ends - starts, len(texts)),
        removed_spans=words.to_spans(starts, ends),
        kept_text=pa.array(kept_texts, pa.binary(), mask=null_mask).view(pa.string()),
    )
