"""Tests for the corpus queries on the sample tables, against SQL or pure Python references."""

import os
import zlib
from collections import Counter
from itertools import accumulate, cycle

import numpy as np
import pytest
from tokenizers import Tokenizer

from cratemill.cli import main
from cratemill.llm import queries, queries_sql
from cratemill.llm.__main__ import JOBS
from tests.llm.brute_force import (
    compute_capped_targets,
    find_close_pairs,
    connected_components,
    simhash,
    words_of,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    assert_scalable_plan,
    read_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def docs(tiny_dir):
    return sorted(read_rows(tiny_dir, "documents"), key=lambda row: row["doc_id"])


def collect_sorted_rows(result_df, expected_schema):
    assert_scalable_plan(result_df)
    assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
    return sorted(collect_tuples(result_df))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["benchmark_contamination", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


def test_source_mix(spark, tiny_dir, docs):
    rows = collect_sorted_rows(
        queries.source_mix(spark, tiny_dir),
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, copies int",
    )
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(words_of(doc["text"]))
    targets = compute_capped_targets(
        sizes, dict(zip(sorted(sizes), cycle([1, 2, 3]))), sizes.total(), 3
    )
    expected = [
        (
            d["doc_id"],
            len(words_of(d["text"])),
            sizes[d["source"]],
            float(targets[d["source"]]),
        )
        for d in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(
        taken == size * copies <= 3 * size for _, size, _, _, taken, copies in rows
    )


def test_quality_scores(spark, tiny_dir, docs):
    schema = "doc_id bigint, quality_score double, keep boolean"
    rows = collect_sorted_rows(queries.quality_scores(spark, tiny_dir), schema)
    keep_by_id = {doc_id: keep for doc_id, _, keep in rows}
    matches_label = [
        keep_by_id[row["doc_id"]] == row["quality"]
        for row in read_rows(tiny_dir, "labels")
    ]
    assert len(rows) == len(docs) and np.mean(matches_label) >= 0.95


def test_toxicity_scores_ignore_held_out_labels(spark, tiny_dir, data_dir):
    labels_df = queries.read_corpus_table(spark, tiny_dir, "labels")
    flip_held_out_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df.selectExpr("doc_id", flip_held_out_expr).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    queries.read_corpus_table(spark, tiny_dir).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    rows = collect_sorted_rows(queries.toxicity_scores(spark, tiny_dir), schema)
    assert_same_rows(queries.toxicity_scores(spark, data_dir), rows)
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (
            zlib.crc32(b"%d" % doc_id) % 4 == 2,
            score >= 0.3,
        )


def test_nearest_embeddings(spark, tiny_dir):
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    rows = collect_sorted_rows(queries.nearest_embeddings(spark, tiny_dir), schema)
    vectors = {
        r["vec_id"]: np.array(r["embedding"]) for r in read_rows(tiny_dir, "embeddings")
    }
    expected = []
    for query_id in (n for n in vectors if n % 100 == 0):
        distances = (
            (float(np.linalg.norm(v - vectors[query_id])), n)
            for n, v in vectors.items()
        )
        expected += [
            (query_id, rank, n, d) for rank, (d, n) in enumerate(sorted(distances))
        ][1:11]
    assert_same_rows(rows, expected)


def test_document_shards(spark, tiny_dir, docs):
    rows = collect_sorted_rows(
        queries.document_shards(spark, tiny_dir),
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint,"
        " grown_shard int",
    )
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "key") for n, text in texts.items()
    ]
    assert [row[:4] for row in rows] == expected
    assert all(
        0 <= shard < 8 and grown_shard in (shard, 8)
        for *_, shard, _, grown_shard in rows
    )


def test_near_duplicates(spark, tiny_dir, docs):
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    fingerprints = {doc["doc_id"]: simhash(doc["text"]) for doc in docs}
    component_ids = {}
    components = connected_components(
        fingerprints.values(), find_close_pairs(fingerprints.values(), 3)
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, tiny_dir), schema) == [
        (n, f"{fp:016x}", component_ids.setdefault(components[fp], n))
        for n, fp in fingerprints.items()
    ]


def test_token_stream(spark, tiny_dir, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    encoded = [
        tokenizer.encode(d["text"], add_special_tokens=False).ids + [0] for d in docs
    ]
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    assert collect_sorted_rows(queries.token_stream(spark, tiny_dir), schema) == [
        (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc, ids, start in zip(
            docs, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]


def test_cli_writes_query_result(spark, tiny_dir, out_dir):
    main(["formatted_conversations", tiny_dir, out_dir, "--show", "0"], JOBS)
    total_turns = sum(
        row["n_turns"] for row in read_rows(out_dir, "formatted_conversations")
    )
    assert total_turns == len(read_rows(tiny_dir, "conversations"))
