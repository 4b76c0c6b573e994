"""Tests for the contamination automaton against brute-force matching. Benchmark items are synthetic."""

import random

import pytest

from cratemill.llm.decontamination import drop_contaminated, find_contamination
from cratemill.sources.literals import create_small_dataframe
from tests.llm.brute_force import find_benchmark_hits, normalized_words
from tests.llm.support import LONG_TEXT, create_documents_from_texts, generate_text
from tests.support import get_physical_plan, collect_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def assert_matches_brute_force(result_df, items, window_words):
    rows = result_df.collect()
    expected = find_benchmark_hits([row.text for row in rows], items, window_words)
    for row, (hit_positions, item_ids) in zip(rows, expected):
        words = normalized_words(row.text)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert hit_positions == {
            i
            for word_start, word_end, _, _ in row.hit_spans
            for i in range(word_start, word_end)
        }
        for word_start, word_end, char_start, char_end in row.hit_spans:
            assert (
                normalized_words(row.text[char_start:char_end])
                == words[word_start:word_end]
            )
    return rows


@pytest.mark.parametrize("automaton_text_bytes", [10_000, 150])
def test_matches_overlapping_windows_and_short_items(spark, automaton_text_bytes):
    rng = random.Random(0)

    def random_text(num_words):
        return "".join(
            rng.choice("aAbéÉ") + rng.choice([" ", "_", "?\n"])
            for _ in range(num_words)
        )

    items = [(i % 12, random_text(rng.randint(3, 12))) for i in range(15)]
    docs = create_documents_from_texts(
        spark, [random_text(rng.randint(0, 60)) for _ in range(300)]
    )
    benchmark_df = create_small_dataframe(spark, ITEMS_SCHEMA, items)
    result_df = find_contamination(
        docs, benchmark_df, window_words=5, automaton_text_bytes=automaton_text_bytes
    )
    assert (
        50
        < sum(row.n_hit > 0 for row in assert_matches_brute_force(result_df, items, 5))
        < 290
    )


def test_locates_questions_and_answers_in_original_text(spark):
    benchmark_df = create_small_dataframe(
        spark,
        "item_id string, question string, answer string",
        [("q1", "Why, é?", "So that")],
    )
    docs = create_documents_from_texts(
        spark, ["😀 WHY... é and  so-that.", "why", "é so"]
    )
    result_df = find_contamination(
        docs, benchmark_df, item_columns=["question", "answer"]
    )
    (row,) = result_df.filter("n_hit > 0").collect()
    assert [row.text[span.start : span.end] for span in row.hit_spans] == [
        "WHY... é",
        "so-that",
    ]


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark, odd_docs):
    items = [(None, "ONE"), (1, None), (2, ""), (3, LONG_TEXT[-200:])] + [
        (4, generate_text(1, 80))
    ] * 2
    benchmark_df = create_small_dataframe(spark, ITEMS_SCHEMA, items)
    rows = assert_matches_brute_force(
        find_contamination(odd_docs, benchmark_df), items, 10
    )
    assert sorted(row.doc_id for row in rows if row.n_hit) == [1, 1, 7, 2**62]

    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    assert get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    assert len(collect_tuples(clean_df)) == len(rows) - 4


def test_handles_empty_inputs(spark, no_docs):
    assert (
        find_contamination(
            no_docs, create_small_dataframe(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents_from_texts(spark, ["a"]),
            create_small_dataframe(spark, ITEMS_SCHEMA, []),
        ).count()
        == 1
    )
