"""Queries that apply each operator to a directory of tables and return easily verified results.

The directory holds the Parquet tables ``documents`` (doc_id, text, source), ``benchmark`` (item_id,
text), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id, embedding) and ``conversations``
(conv_id, turn, role, text). Most queries return counts and digests instead of texts and files.
"""

import os
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemill.llm import (
    mixing,
    quality,
    sharding,
    simhash,
    token_files,
    toxicity,
    vector_search,
)
from cratemill.llm.chat import ChatTemplate, turns_to_events, format_conversations
from cratemill.llm.decontamination import find_contamination
from cratemill.llm.substrings import remove_repeated_passages
from cratemill.operators.skew import skew_join
from cratemill.sources.scratch import (
    materialize,
    materialize_with_count,
    new_output_path,
)
from cratemill.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document (``taken``) with source weights cycling 1, 2, 3."""
    docs_df = read_corpus_table(spark, data_dir)
    plan_df = mixing.plan_mix(docs_df, mixing.cyclic_weights(SOURCE_WEIGHTS))
    return plan_df.selectExpr(
        "key.id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and digest the matching items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_corpus_table(spark, data_dir), benchmark_df
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``quality_score`` and ``keep`` flag, learned without labels."""
    docs_df = read_corpus_table(spark, data_dir)
    scored_df = quality.score_quality(docs_df, quality.fit_quality_model(docs_df))
    return scored_df.select("doc_id", "quality_score", "keep")


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the 25% split whose labels are held out for evaluation."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )
    return toxicity.fit_toxicity_model(read_corpus_table(spark, data_dir), labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and ``held_out`` flag."""
    model = train_toxicity_model(spark, data_dir)
    return toxicity.score_toxicity(read_corpus_table(spark, data_dir), model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Search all vectors for the nearest neighbours of those whose id is divisible by 100."""
    vectors_df = vector_search.filter_valid_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    index = vector_search.build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    beam = vector_search.tune_beam(index, queries_df, count)
    return vector_search.search_index(index, queries_df, count, beam)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``shard`` and ``slot`` for 8 shards, and ``grown_shard`` for 9."""
    metadata_df = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    grown_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.uniform_shard_weights(NUM_SHARDS + 1)
    )
    sharded_df = sharding.assign_shards(
        metadata_df, sharding.uniform_shard_weights(NUM_SHARDS)
    )
    return sharded_df.withColumn("grown_shard", grown_shard)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the completed turns in ``conversations`` as training text with loss spans."""
    return format_conversations(
        turns_to_events(read_corpus_table(spark, data_dir, "conversations"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed in repeats of 35 or more words, and digest the rest."""
    kept_text = F.coalesce("kept_text", F.lit(""))
    normalized_text = F.regexp_replace(
        kept_text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    groups_df = simhash.find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to token files, and read back each one's offset, length and checksum.

    The tokenizer defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    output_path = out_dir or new_output_path(spark, "tokens")
    tokenizer_path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    token_files.write_token_files(
        read_corpus_table(spark, data_dir), output_path, tokenizer_path
    )
    tokens_df = token_files.read_token_files(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations, and digest their turns and the text in their loss spans.

    Hashing is sequential, so each conversation is streamed row by row through a single task.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "page", "piece"
    )
    return _digest_within_partitions(sorted_df, template)


def compute_chat_log_digests(
    events_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format a chat log and compute its conversation digests, shuffling little formatted text.

    The result matches ``compute_conversation_digests``. Most conversations are formatted and
    digested within one partition. Only those whose pages span several partitions are formatted
    again and repartitioned.
    """
    # Hashing makes the join key null-safe. A collision only causes redundant reformatting.
    join_key = F.xxhash64("conv_id")
    partial_digests_df = materialize(
        _digest_within_partitions(format_conversations(events_df, template), template)
    )
    keyed_df = partial_digests_df.withColumn("key", join_key)
    split_keys_df, num_split_keys = materialize_with_count(
        keyed_df.groupBy("key").count().filter("count > 1")
    )
    if num_split_keys == 0:
        return partial_digests_df
    complete_df = skew_join(keyed_df, split_keys_df, "key", "left_anti").drop("key")
    # Unlike a semi join, a subquery filter is pushed down through the log's upstream plan.
    split_events_df = events_df.filter(join_key.isin(split_keys_df.select("key")))
    return complete_df.union(
        compute_conversation_digests(
            format_conversations(split_events_df, template), template
        )
    )


def _digest_within_partitions(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Return one digest row per consecutive run of a conversation's rows within a partition."""
    return formatted_df.mapInArrow(
        partial(_digest_conversations, template),
        f"""conv_id {formatted_df.schema["conv_id"].dataType.simpleString()}, n_turns bigint,
        turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint""",
    )


def _digest_conversations(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compute_digest(conv_id: pa.Scalar, conv_rows: Iterator[tuple]) -> tuple:
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for _, text, spans in conv_rows:
            messages = template.parse(text)
            loss_text = "".join(
                template.unescape(text[s["start"] : s["end"]]) for s in spans
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in messages).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(messages)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    rows = (
        row
        for batch in batches
        for row in zip(
            batch["conv_id"], batch["text"].to_pylist(), batch["loss_spans"].to_pylist()
        )
    )
    column_names = [
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    ]
    for digests in batched(
        (compute_digest(*group) for group in groupby(rows, itemgetter(0))), 10_000
    ):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*digests)], column_names
        )
