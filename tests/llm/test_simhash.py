"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs Python reference."""

import random

import pytest

from cratemill.llm import simhash
from cratemill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from cratemill.sources.literals import create_small_dataframe
from tests.llm import brute_force
from tests.llm.brute_force import find_close_pairs, connected_components
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import (
    as_if_huge,
    assert_same_rows,
    get_physical_plan,
    collect_tuples,
)


def expected_groups(rows):
    fingerprints = [
        (brute_force.simhash(text) + 2**63) % 2**64 - 2**63 for _, text, _ in rows
    ]
    components = connected_components(
        fingerprints, find_close_pairs(set(fingerprints), 3)
    )
    docs_with_id = [
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ]
    return [
        (
            row[0],
            fp,
            min(
                (n for n, other_fp in docs_with_id if other_fp in components[fp]),
                default=None,
            ),
        )
        for row, fp in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize(
    ("max_distance", "cell_points"), [(3, 1024), (3, 25), (1, 1), (6, 1024)]
)
def test_spanning_edges_match_brute_force_components(
    spark, monkeypatch, max_distance, cell_points
):
    monkeypatch.setattr(simhash, "CELL_POINTS", cell_points)
    rng = random.Random(0)
    fingerprints = {0, -1, -(2**63), 0b0101_0101, 0b1010_1010}
    for cluster_size in [300] + [4] * 100:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, max_distance + 2))
            for _ in range(cluster_size)
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }
    edges_df = find_spanning_edges(
        create_small_dataframe(spark, "fingerprint bigint", zip(fingerprints)),
        max_distance,
    )
    expected = connected_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )
    assert connected_components(fingerprints, collect_tuples(edges_df)) == expected


def test_deduplicates_edit_chains_and_exact_copies_to_one_row_per_group(spark):
    words, texts = (
        generate_text("draft", 600).split(),
        [generate_text("copied", 50)] * 60,
    )
    for edit in range(60):
        words[edit * 10] = f"EDIT{edit}"
        texts += [" ".join(words), generate_text(edit, 3 * edit)]
    rows = [(1000 - i, text, "web") for i, text in enumerate(texts)]
    expected = expected_groups(rows)
    assert (
        len({fp for _, fp, _ in expected})
        > len({component_id for *_, component_id in expected}) + 20
    )
    with as_if_huge(spark):
        assert_same_rows(
            find_near_duplicate_groups(create_documents_df(spark, rows)), expected
        )
        deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
        # Expect one shuffle for the rows and one for the keys to keep.
        assert (
            get_physical_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
        )
        assert_same_rows(
            deduplicated_df.select("doc_id"),
            {(component_id,) for *_, component_id in expected},
        )


def test_handles_edge_case_rows(odd_docs):
    assert_same_rows(
        find_near_duplicate_groups(odd_docs), expected_groups(EDGE_CASE_ROWS)
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    blank_duplicates = {(3, "", None), EDGE_CASE_ROWS[5], (None, None, None)}
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "source"),
        {*EDGE_CASE_ROWS} - blank_duplicates,
    )


def test_handles_empty_input(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []
