"""Tests that each pipeline stage removes only the intended documents. The toxic text is synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cratemill.llm.queries import read_corpus_table
from cratemill.sources.scratch import materialize
from tests.llm.support import generate_text
from tests.support import assert_same_rows, collect_tuples

CLEAN = range(200)
TOXIC = range(200, 240)
COPIES = range(240, 260)
LEAKED = range(260, 265)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    question = generate_text("question", 30)
    texts = [generate_text(f"text {n}", 300) for n in CLEAN]
    texts += [f"{generate_text(f'text {n}', 300)} nincompoop" for n in TOXIC]
    texts += [texts[n % 3].upper() for n in COPIES]
    texts += [f"{generate_text(f'text {n}', 300)} {question.title()}" for n in LEAKED]
    ids = range(len(texts))
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "source": ["ab"[n % 2] for n in ids],
        },
        "labels": {"doc_id": ids, "toxic": [int(n in TOXIC) for n in ids]},
        "benchmark": {"item_id": [1], "text": [question]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), Path(corpus_dir, f"{name}.parquet"))
    return str(corpus_dir)


def run_pipeline_stages(spark, docs, corpus_dir):
    input_columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = outputs[name] = materialize(stage(spark, docs, corpus_dir))
    assert docs.columns == [*input_columns, "shard", "slot"]
    return outputs


def count_doc_ids(docs):
    return Counter(doc_id for (doc_id,) in collect_tuples(docs.select("doc_id")))


def test_each_stage_drops_its_target_documents_and_keeps_clean_ones(spark, corpus):
    outputs = run_pipeline_stages(spark, read_corpus_table(spark, corpus), corpus)
    assert count_doc_ids(outputs["toxicity"]) == Counter([*CLEAN, *COPIES, *LEAKED])
    assert count_doc_ids(outputs["near_duplicates"]) == Counter([*CLEAN, *LEAKED])
    assert count_doc_ids(outputs["decontamination"]) == Counter(CLEAN)
    counts_by_source = dict(collect_tuples(outputs["mixing"].groupBy("source").count()))
    assert counts_by_source == pytest.approx({"a": 200 / 3, "b": 400 / 3}, abs=1)
    assert count_doc_ids(outputs["sharding"]) == count_doc_ids(outputs["mixing"])
    assert_same_rows(corpus_pipeline.run(spark, corpus), outputs["sharding"])


def test_all_stages_handle_edge_case_rows(spark, corpus, odd_docs):
    outputs = run_pipeline_stages(spark, odd_docs, corpus)
    assert_same_rows(outputs["toxicity"], odd_docs)
    assert count_doc_ids(outputs["decontamination"]) == Counter(
        [1, 1, 2, None, None, -5, 2**62, 6, 7]
    )
    assert set(collect_tuples(outputs["sharding"].drop("shard", "slot"))) <= set(
        collect_tuples(odd_docs)
    )


def test_all_stages_handle_empty_input(spark, corpus, no_docs):
    assert run_pipeline_stages(spark, no_docs, corpus)["sharding"].collect() == []
