"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from cratemill.sources.literals import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' intermediate columns or are hard to quote.
CLASHING_COLUMN_NAMES = (
    "row key id content size copies rows count draw number first origin spans hits result col"
    " fingerprint n_hit toxicity _slice _row _copy _hash _shard a.b `quoted`"
).split()


def generate_text(seed, num_words, vocab_size=5000):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrstv" for vowel in "aeiou"]

    def generate_word():
        rank = int(vocab_size ** rng.random())
        word = "".join(syllables[rank // 50**k % 50] for k in range(3) if rank >= 50**k)
        return word + rng.choice(["."] + [""] * 11)

    return " ".join(generate_word() for _ in range(num_words))


LONG_TEXT = generate_text("long", 150_000)

EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "web"),
    (1, generate_text(1, 80), "web"),
    (1, generate_text(2, 80), "web"),
    (2, None, "web"),
    (3, "", None),
    (4, " \t\r\n\x0b\x0c ", "books"),
    (None, generate_text(3, 60), None),
    (None, generate_text(4, 60), "books"),
    (None, None, None),
    (-5, "Ünï cödé 😀 İSTANBUL\x00end x  <|endoftext|> it's, 1.5,\n\n y", "Books"),
    (2**62, LONG_TEXT, "web"),
    (6, "x" * 20_000, "😀"),
    (7, "one", "～"),
]


def create_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text, source)`` rows."""
    return create_small_dataframe(spark, DOCUMENTS_SCHEMA, rows).repartition(
        num_partitions
    )


def create_documents_from_texts(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_documents_df(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def with_clashing_columns(df):
    """Add a literal column for each of ``CLASHING_COLUMN_NAMES``, with its name as the value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMN_NAMES))
