"""Tests that Lempel-Ziv parsing removes exactly the same words as brute-force window counting."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cratemill.llm import substrings
from cratemill.llm.lempel_ziv import ReferenceBlock
from cratemill.llm.substrings import remove_repeated_passages
from tests.llm.brute_force import remove_repeated_windows, words_of
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_from_texts,
    generate_text,
    with_clashing_columns,
)
from tests.support import as_if_huge, collect_tuples


def assert_matches_brute_force(result_df, min_words):
    rows = result_df.collect()
    for row, expected_words in zip(
        rows, remove_repeated_windows([row.text for row in rows], min_words)
    ):
        assert words_of(row.kept_text) == expected_words
        assert (row.n_words, row.n_removed) == (
            len(words_of(row.text)),
            row.n_words - len(expected_words),
        )
        removed_words = [
            words_of(row.text[span.start : span.end]) for span in row.removed_spans
        ]
        assert sum(map(len, removed_words)) == row.n_removed
    return rows


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=1).map(" ".join), min_size=1), st.integers(1, 6)
)
def test_long_factors_and_boundary_checks_cover_every_repeated_window(texts, min_words):
    block = ReferenceBlock(pa.array(texts))
    spans = zip(*block.repeated_spans(np.arange(len(texts)), min_words))
    covered = {position for start, end in spans for position in range(start, end)}
    remaining_words = [
        [
            word
            for position, word in enumerate(text.split(), start)
            if position not in covered
        ]
        for text, start in zip(texts, block.starts)
    ]
    assert remaining_words == list(remove_repeated_windows(texts, min_words))


@pytest.mark.parametrize(
    ("min_words", "excerpts_per_anchor"), [(35, 1000), (35, 3), (4, 20)]
)
def test_handles_shared_passages_near_threshold_and_periodic_text(
    spark, monkeypatch, min_words, excerpts_per_anchor
):
    monkeypatch.setattr(substrings, "EXCERPTS_PER_ANCHOR", excerpts_per_anchor)
    rng = random.Random(0)
    passage = generate_text("passage", 1500).split()
    texts = [f"again{n} " * (33 + n) for n in range(5)] + ["tick tock " * 40]
    for seed in range(120):
        start = rng.choice([0, rng.randrange(len(passage))])
        excerpt = rng.choice(" \n").join(passage[start : start + rng.randint(30, 60)])
        texts.append(
            f"{generate_text(seed, rng.randint(0, 40))} {excerpt} {generate_text(-seed, 5)}"
        )
    with as_if_huge(spark):
        result_df = remove_repeated_passages(
            create_documents_from_texts(spark, texts), min_words=min_words
        )
        rows = assert_matches_brute_force(result_df, min_words)
    assert 0 < sum(row.n_removed for row in rows) < sum(row.n_words for row in rows)


def test_near_duplicates_are_not_exploded_into_all_windows(spark, monkeypatch):
    original_collapse = substrings._collapse_copies
    row_counts = []

    def count_and_collapse(excerpts_df, *content_cols):
        row_counts.append(excerpts_df.count())
        return original_collapse(excerpts_df, *content_cols)

    monkeypatch.setattr(substrings, "EXCERPTS_PER_ANCHOR", 20)
    monkeypatch.setattr(substrings, "_collapse_copies", count_and_collapse)
    words = generate_text("original", 100).split()
    texts = [
        " ".join([*words[: n % 100], f"edit{n}", *words[n % 100 + 1 :]])
        for n in range(300)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_from_texts(spark, texts)), 35
    )
    excerpt_count, *fragment_counts = row_counts
    assert 0 < max(fragment_counts) < 2 * excerpt_count


def test_kept_text_preserves_whitespace(spark):
    docs = create_documents_from_texts(spark, [" é\n\nx y  z\tlast ", "x y z"])
    result_df = remove_repeated_passages(docs, min_words=3).orderBy("doc_id")
    assert collect_tuples(result_df.select("kept_text")) == [(" é\n\nlast ",), ("",)]


def test_handles_edge_case_rows(spark, odd_docs):
    suffix_df = with_clashing_columns(
        create_documents_from_texts(spark, [LONG_TEXT[-400:]])
    )
    rows = assert_matches_brute_force(
        remove_repeated_passages(odd_docs.union(suffix_df)), 35
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert sorted(row.doc_id for row in rows if row.n_removed) == [0, 1, 1, 2**62]
    assert all(row.kept_text == row.text for row in rows if not row.n_removed)
    assert {(row.key, row.spans, row.result) for row in rows} == {
        ("key", "spans", "result")
    }


def test_handles_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
