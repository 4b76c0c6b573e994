"""Data skew tests.

Most rows duplicate one text and broadcasts are disabled. Results must still be complete,
with the duplicates spread across tasks.
"""

import pytest
from pyspark.sql import functions as F

from cratemill.llm.decontamination import find_contamination
from cratemill.llm.mixing import mix_sources, named_weights
from cratemill.llm.substrings import remove_repeated_passages
from cratemill.sources.literals import create_small_dataframe
from tests.llm.support import create_documents_df, generate_text, with_clashing_columns
from tests.support import as_if_huge, settings, collect_tuples

COPIES, OTHERS = 600, 100
DUPLICATED_TEXT = generate_text("copied", 40)


@pytest.fixture
def docs(spark):
    rows = [(-1, DUPLICATED_TEXT, "web")] * COPIES + [
        (n, generate_text(n, 40), "books") for n in range(OTHERS)
    ]
    tagged_df = create_documents_df(spark, rows, 12).withColumn(
        "tags", F.expr("map('kind', source)")
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with as_if_huge(spark), settings(spark, no_coalesce_conf):
        yield with_clashing_columns(tagged_df)


def assert_only_duplicates_found_across_tasks(result_df, count_col):
    rows = collect_tuples(result_df.select("doc_id", count_col, F.spark_partition_id()))
    assert sorted(row[:2] for row in rows) == [(-1, 40)] * COPIES + [
        (n, 0) for n in range(OTHERS)
    ]
    assert len({partition_id for doc_id, _, partition_id in rows if doc_id == -1}) > 2


def test_decontamination_handles_skew_with_chunked_benchmark(spark, docs):
    items = [
        (0, DUPLICATED_TEXT),
        *((n, generate_text(f"item {n}", 40)) for n in range(1, 4)),
    ]
    benchmark_df = create_small_dataframe(spark, "item_id bigint, text string", items)
    result_df = find_contamination(docs, benchmark_df, automaton_text_bytes=400)
    assert_only_duplicates_found_across_tasks(result_df, "n_hit")


def test_repeated_passage_removal_handles_skew(docs):
    assert_only_duplicates_found_across_tasks(
        remove_repeated_passages(docs), "n_removed"
    )


def test_mixing_handles_skew(docs):
    mixed_df = mix_sources(docs, named_weights({"web": 5, "books": 2}))
    counts_by_source = dict(collect_tuples(mixed_df.groupBy("source").count()))
    assert counts_by_source == pytest.approx({"web": 500, "books": 200}, abs=1)
