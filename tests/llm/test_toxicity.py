"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

import math
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cratemill.llm import queries
from cratemill.llm.deobfuscation import Decoder
from cratemill.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    deobfuscate_texts,
    score_toxicity,
)
from cratemill.sources.literals import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_from_texts,
    generate_text,
)
from tests.support import assert_same_rows, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
OBFUSCATED_SPELLINGS = {
    "idiot": ["1d10t", "IDI0T", "id.iot", "i d i o t", "1 d 1 0 t"],
    "stupid": ["$tup!d", "s.t.u.p.i.d", "stuuuuupid", "5tu_p1d"],
    "loser": ["l0s3r", "1oser", "l000000ser", "loserrrr"],
    "crétin": ["c r é t i n", "crééééét1n"],
}


@pytest.fixture(scope="module")
def model(spark):
    insults = list(OBFUSCATED_SPELLINGS) * 25
    texts = [
        f"{generate_text(n, 40)} {insult} {generate_text(-n, 9)}"
        for n, insult in enumerate(insults)
    ]
    texts += [generate_text(n, 50) + " good 2024 book" for n in range(100, 600)]
    labels = create_small_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n < len(insults))) for n in range(len(texts))]
    )
    return fit_toxicity_model(create_documents_from_texts(spark, texts), labels)


def test_obfuscated_insults_are_restored_and_scored_as_toxic(spark, model):
    cases = {
        f"Ba {variant}, ke": f"ba {word}, ke"
        for word in OBFUSCATED_SPELLINGS
        for variant in OBFUSCATED_SPELLINGS[word]
    }
    rows = score_toxicity(
        deobfuscate_texts(create_documents_from_texts(spark, cases), model), model
    ).collect()
    assert {row.text: row.restored_text for row in rows} == cases
    assert min(row.toxicity for row in rows) > 0.9


def test_decoder_preserves_numbers_punctuation_and_double_letters(model):
    plain_texts = [
        "good book!!!",
        "in 2024, $1000 + 50",
        "1.5 | 3 4 5",
        "idiot!",
        "😀 é",
        "",
    ]
    decoder = Decoder(model.character_costs)
    assert decoder.restore(pa.array([*plain_texts, "goooood"])).to_pylist() == [
        *plain_texts,
        "good",
    ]


@pytest.mark.parametrize("word", ["1d10t", "b4k3", "t0d1s0", "9o0d", "m1l11"])
def test_decoder_finds_minimum_cost_candidate(model, word):
    substitutions = {"0": "0o", "1": "1il", "3": "3e", "4": "4a", "9": "9g"}

    def compute_cost(candidate):
        symbols = [0, 0, 0, *(27 if c.isdigit() else ord(c) - 96 for c in candidate), 0]
        cost_table = model.character_costs.reshape(32, 32, 32, 32)
        num_substitutions = sum(
            original != decoded for original, decoded in zip(word, candidate)
        )
        return 2 * num_substitutions + sum(
            cost_table[*symbols[n : n + 4]] for n in range(len(candidate) + 1)
        )

    (restored,) = Decoder(model.character_costs).restore(pa.array([word])).to_pylist()
    assert compute_cost(restored) == min(
        map(compute_cost, product(*(substitutions.get(c, c) for c in word)))
    )


def test_character_probabilities_sum_to_one_for_every_context(model):
    totals = (math.e**-model.character_costs).reshape(-1, 32).sum(axis=1)
    assert totals == pytest.approx(1, abs=1e-4)


def test_detects_insult_at_end_of_long_text(spark, model):
    docs = create_documents_from_texts(
        spark, [LONG_TEXT, LONG_TEXT + " 1d10t", "a1" * 50_000]
    )
    assert_same_rows(drop_toxic(docs, model).select("doc_id"), [(0,), (2,)])


def test_learns_stem_only_when_seen_in_multiple_documents(spark):
    toxic_texts = [
        f"{generate_text(n, 30)} zqxav{n} zqxav{n}b zqxav{n}c" for n in range(2)
    ]
    toxic_texts += [
        generate_text(2, 30) + " wxyq" * 500,
        *(generate_text(n, 30) for n in range(3, 20)),
    ]
    texts = toxic_texts + [generate_text(n, 30) for n in range(20, 200)]
    labels = create_small_dataframe(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
    )
    fitted_model = fit_toxicity_model(create_documents_from_texts(spark, texts), labels)

    eval_docs = create_documents_from_texts(
        spark, ["", "wxyq wxyq", "zqxaving", "zqxaving zqxaved"]
    )
    scores = score_toxicity(eval_docs, fitted_model).orderBy("doc_id").collect()
    empty_score, rare_term_score, one_match_score, two_match_score = (
        row.toxicity for row in scores
    )
    assert empty_score == rare_term_score < one_match_score < two_match_score


def test_recall_and_false_positive_rate_on_held_out_sample(spark, samples):
    sample_path = f"{samples}/sf0.1"
    held_out_df = queries.toxicity_scores(spark, sample_path).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_corpus_table(spark, sample_path, "labels"), "doc_id"
    )
    flag_rate_by_label = dict(
        collect_tuples(labelled_df.groupBy("toxic").avg("predicted"))
    )
    assert flag_rate_by_label[1] >= 0.85 and flag_rate_by_label[0] <= 0.02


def test_fits_and_scores_edge_case_rows(spark, odd_docs, model):
    labels = create_small_dataframe(
        spark, LABELS_SCHEMA, [(1, 1), (1, 0), (2, 1), (3, 0), (None, 1), (4, None)]
    )
    scores = score_toxicity(odd_docs, fit_toxicity_model(odd_docs, labels)).select(
        "toxicity"
    )
    assert [0 < score < 1 for (score,) in collect_tuples(scores)] == [True] * len(
        EDGE_CASE_ROWS
    )
    assert_same_rows(drop_toxic(odd_docs, model), odd_docs)


def test_model_fitted_without_labels_flags_nothing(spark, no_docs):
    untrained_model = fit_toxicity_model(
        no_docs, no_docs.select("doc_id", F.lit(1).alias("toxic"))
    )
    assert score_toxicity(no_docs, untrained_model).collect() == []
    assert (
        drop_toxic(
            create_documents_from_texts(spark, ["idiot", None]), untrained_model
        ).count()
        == 2
    )
