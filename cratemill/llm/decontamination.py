"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Texts are normalized by lowercasing A to Z and splitting into words: runs of digits, letters and
non-ASCII characters. The automaton indexes every word window (n-gram) of the benchmark's questions
and answers, and scans a document in a single pass, one word per step. Each word is hashed to one
symbol, which makes the automaton several times smaller than a character-level one. Candidate
matches are verified against the actual words, and their offsets are mapped back to the original
text.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from ahocorasick import STORE_LENGTH, Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemill.llm.arrays import merge_spans, to_struct_array
from cratemill.llm.rows import lookup_join, pack_rows, unpack_rows
from cratemill.llm.tasks import broadcast_per_worker, chunked_text_udf
from cratemill.llm.words import ALPHANUMERIC, SPANS_SCHEMA, Words
from cratemill.sources.scratch import materialize, materialize_with

_HITS_SCHEMA = (
    f"struct<n_words: bigint, hit_spans: {SPANS_SCHEMA}, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_columns: Sequence[str] = ("text",),
    automaton_text_bytes: int = 2 * 1024**2,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` to each document.

    A window is ``window_words`` consecutive words from one of an item's ``item_columns``, such as
    its question or answer, or the whole value if it is shorter. Every document word covered by a
    matching window counts as a hit. ``hit_spans`` holds the hit positions, and ``item_ids`` the
    matching item ids as sorted strings.

    The corpus is not shuffled. An automaton uses about 100 times the memory of its text, so a
    benchmark larger than ``automaton_text_bytes`` is hash-partitioned into parts of that size, each
    requiring its own corpus scan.

    Null and empty texts in either input have no words, and long texts are not truncated. Rows are
    processed independently, so duplicate rows and null ids are kept. Item ids are deduplicated, and
    a null item id is reported as an empty string. An empty benchmark produces no hits, and an empty
    corpus produces an empty result. Input columns named like an output column are overwritten.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    passages = benchmark.select(
        F.coalesce(F.col(item_id_column).cast("string"), F.lit("")).alias("item"),
        F.explode(F.array(*item_columns)).alias("text"),
    )
    items, total_bytes = materialize_with(
        passages.distinct(), F.sum(F.octet_length("text"))
    )
    n_parts = max(1, math.ceil((total_bytes or 0) / automaton_text_bytes))
    part_id = F.pmod(F.xxhash64("item", "text"), F.lit(n_parts))

    def build_scanner(part_index: int) -> Callable[..., Column]:
        return _build_scan_udf(items.filter(part_id == part_index), window_words)

    null_hits = {
        "hit_spans": F.lit(None).cast(SPANS_SCHEMA),
        "item_ids": F.lit(None).cast("array<string>"),
    }
    rows = pack_rows(docs, key=F.unhex(F.md5(text_column)))
    text = F.col("row")[text_column]
    if n_parts == 1:
        rows = rows.withColumns(null_hits)
    else:
        scans = (build_scanner(i)(text, *null_hits.values()) for i in range(1, n_parts))
        rows = lookup_join(
            rows, _aggregate_hits([_materialize_hits(rows, scan) for scan in scans])
        )
    hits = rows.select("row", build_scanner(0)(text, *null_hits).alias("hits")).select(
        "row", "hits.*"
    )
    n_hit = F.expr(
        "aggregate(hit_spans, 0L, (n, span) -> n + span.end_word - span.first_word)"
    )
    return unpack_rows(
        hits.withColumn("n_hit", n_hit), "n_words", "n_hit", "hit_spans", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    **options: object,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` reports no hits."""
    scanned = find_contamination(
        pack_rows(docs, text=F.col(text_column)), benchmark, **options
    )
    return unpack_rows(scanned.filter("n_hit = 0"))


def _build_scan_udf(items: DataFrame, window_words: int) -> Callable[..., Column]:
    get_index = broadcast_per_worker(
        items.sparkSession,
        items.toArrow(),
        lambda table: _WindowIndex(table, window_words),
    )
    return chunked_text_udf(lambda *columns: get_index().scan(*columns), _HITS_SCHEMA)


def _materialize_hits(rows: DataFrame, scan: Column) -> DataFrame:
    # A DataFrame filter on the result would be pushed down and evaluate the scan UDF twice.
    hit = F.inline(F.filter(F.array(scan), lambda hits: F.size(hits["item_ids"]) > 0))
    return materialize(rows.select("key", hit).distinct())


def _aggregate_hits(hit_dfs: Sequence[DataFrame]) -> DataFrame:
    aggs = (
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("hit_spans", "item_ids")
    )
    return materialize(reduce(DataFrame.unionByName, hit_dfs).groupBy("key").agg(*aggs))


class _WindowIndex:
    """An automaton over benchmark word windows, with a mapping from each window to its item ids."""

    def __init__(self, items: pa.Table, window_words: int):
        words, symbols = _normalize_words(items["text"].combine_chunks())
        starts, ends, rows = words.windows(window_words)
        item_ids = items["item"].to_pylist()
        self._items_of = defaultdict(set)
        self._automaton = Automaton(STORE_LENGTH)
        for window, start, end, row in zip(
            words.phrases(starts, ends), starts, ends, rows
        ):
            self._items_of[window].add(item_ids[row])
            self._automaton.add_word(symbols[start:end])
        self._automaton.make_automaton()

    def scan(
        self, texts: pa.Array, prior_spans: pa.Array, prior_item_ids: pa.Array
    ) -> pa.Array:
        """Find the hits in ``texts`` and merge them with hits from other benchmark partitions."""
        words, symbols = _normalize_words(texts)
        matches = self._automaton.iter(symbols) if self._items_of else ()
        last_words, lengths = np.fromiter(matches, np.dtype((np.int64, 2))).T
        starts = last_words + 1 - lengths
        ends = last_words + 1
        rows = np.searchsorted(words.first, starts, "right") - 1
        windows = words.phrases(starts, ends)
        is_valid = np.array([window in self._items_of for window in windows], bool)
        is_valid &= ends <= words.first[rows + 1]

        item_ids = [set(ids or ()) for ids in prior_item_ids.to_pylist()]
        for row, window in {
            (rows[match], windows[match]) for match in np.flatnonzero(is_valid)
        }:
            item_ids[row] |= self._items_of[window]
        spans = np.hstack(
            [(starts[is_valid], ends[is_valid]), words.from_spans(prior_spans)]
        )
        return to_struct_array(
            n_words=words.counts,
            hit_spans=words.to_spans(*merge_spans(*spans)),
            item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        )


def _normalize_words(texts: pa.Array) -> tuple[Words, str]:
    """Split ``texts`` into normalized words and hash each word to one of 32 symbols."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    return (
        words,
        ((words.hashes() >> 59) + ord("A")).astype(np.uint8).tobytes().decode(),
    )
