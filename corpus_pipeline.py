"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage takes the previous stage's output and the directory containing the auxiliary ``labels``
and ``benchmark`` tables. All stages but the last preserve the input schema, so extra columns of any
name pass through. Empty input produces empty output, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from cratemill.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from cratemill.sources.scratch import release_materialized, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Null and empty texts are kept. Scores depend only on the text, so duplicate rows are either all
    kept or all dropped.
    """
    model = queries.train_toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(docs, model, threshold=queries.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster; null ids sort last.

    Null and empty texts form a single cluster, and duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Null and empty texts are kept. Matching depends only on the text, so duplicate rows are either
    all kept or all dropped.
    """
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark, window_words=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the cyclic source weights 1, 2, 3, 1, and so on.

    Copies keep their id. A null source sorts last, null and empty texts have zero weight, and
    duplicate rows are each sampled.
    """
    return mixing.mix_sources(docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` columns.

    Rows with the same id, including null, go to the same shard, and each gets a unique slot.
    """
    return sharding.assign_shards(
        docs, sharding.uniform_shard_weights(queries.NUM_SHARDS)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        release_materialized(previous_docs)
    return docs
