"""Tests that the label model recovers known accuracies and the quality scorer matches unseen labels."""

import numpy as np
import pytest

from cratemill.llm.labellers import ABSTAIN, BAD, GOOD, fit_label_model
from cratemill.llm.quality import fit_quality_model, score_quality
from cratemill.llm.queries import read_corpus_table
from cratemill.operators.graph import IterationLimitError
from tests.llm.support import EDGE_CASE_ROWS, create_documents_from_texts, generate_text
from tests.support import collect_tuples


def simulate_votes(accuracy_on_good, accuracy_on_bad):
    rng = np.random.default_rng(0)
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), len(accuracy_on_good))) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.3,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    return np.unique(votes, axis=0, return_counts=True)


def test_label_model_recovers_accuracies_without_ground_truth():
    accuracy_on_good = [0.95, 0.9, 0.6, 0.99, 0.5, 0.8]
    accuracy_on_bad = [0.9, 0.7, 0.95, 0.4, 0.5, 0.8]
    model = fit_label_model(*simulate_votes(accuracy_on_good, accuracy_on_bad))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_label_model_raises_when_not_converged():
    with pytest.raises(IterationLimitError):
        fit_label_model(*simulate_votes([0.8] * 4, [0.8] * 4), max_steps=1)


def test_scorer_trained_on_subsample_matches_labels(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir)
    scored_df = score_quality(docs, fit_quality_model(docs, max_training_rows=330))
    labelled_df = scored_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        collect_tuples(
            labelled_df.selectExpr("quality", "int(keep)")
            .groupBy("quality")
            .avg("keep")
        )
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.05


def test_scores_all_edge_case_rows_and_blank_text_scores_zero(spark, odd_docs):
    # Synthetic low-quality documents.
    low_quality_texts = [
        generate_text(n, 50).upper().replace(" ", "### ") for n in range(20)
    ]
    corpus_df = create_documents_from_texts(
        spark, low_quality_texts + [generate_text(n, 20 + n) for n in range(100)]
    )
    model = fit_quality_model(corpus_df.unionByName(odd_docs, allowMissingColumns=True))
    assert {
        (n < 20, keep)
        for n, *_, keep in collect_tuples(score_quality(corpus_df, model))
    } == {
        (True, False),
        (False, True),
    }

    rows = score_quality(odd_docs.withColumnRenamed("col", "keep"), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        (row.quality_score == 0) == (not (row.text or "").strip()) for row in rows
    )
    assert [row.keep for row in rows if row.doc_id in (1, 2**62)] == [True] * 4


def test_model_trained_on_empty_corpus_returns_neutral_score(spark, no_docs):
    model = fit_quality_model(no_docs)
    assert score_quality(no_docs, model).collect() == []
    assert (
        score_quality(create_documents_from_texts(spark, ["some words"]), model)
        .first()
        .quality_score
        == 0.5
    )
