"""Test vectorized tokenization and hashing against a per-text reference implementation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cratemill.llm.tasks import chunk_slices, align_batches_to_keys
from cratemill.llm.words import ALPHANUMERIC, Words
from tests.llm.brute_force import normalized_words, words_of

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "😀",
    " ",
    "\n",
    "\x0b",
    " ",
    "-",
    "7",
    "abcdefgh",
    "z" * 63,
]
texts_strategy = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)


@settings(deadline=None)
@given(texts_strategy)
def test_tokens_hashes_and_spans_match_reference(batch):
    column = pa.array(batch, pa.string())
    normalized = Words(column, ALPHANUMERIC, lower=True)
    for words, tokenize in [(Words(column), words_of), (normalized, normalized_words)]:
        expected = [word for text in batch for word in tokenize(text)]
        starts, ends, _ = words.windows(1)
        assert [word.decode() for word in words.phrases(starts, ends)] == expected
        for codes in (words.hashes(), words.codes()):
            assert (
                len(set(codes)) == len(set(zip(codes, expected))) == len(set(expected))
            )
        texts_with_spans = zip(batch, words.to_spans(starts, ends).to_pylist())
        substrings = [
            text[span["start"] : span["end"]]
            for text, spans in texts_with_spans
            for span in spans
        ]
        assert list(map(tokenize, substrings)) == [[word] for word in expected]


@settings(deadline=None)
@given(texts_strategy, st.integers(1, 50))
def test_chunks_cover_every_text_exactly_once(batch, chunk_size):
    slices = chunk_slices(pa.array(batch, pa.string()), chunk_size)
    assert [text for row_slice in slices for text in batch[row_slice]] == batch


def test_key_spanning_batches_is_merged_into_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [], [2, 2], [2, 3, 4], [4])
    ]
    aligned_keys = [
        batch["key"].to_pylist() for batch in align_batches_to_keys(batches, ["key"])
    ]
    assert aligned_keys == [[1], [2, 2, 2, 2, 3], [4, 4]]
