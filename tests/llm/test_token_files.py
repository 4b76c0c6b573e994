"""Tests that token files round-trip the tokenizer's IDs exactly and support per-document reads."""

import os
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer
from zstandard import ZstdDecompressor

from cratemill.llm import encoding
from cratemill.llm.encoding import Encoder
from cratemill.llm.seekable import DamagedFileError, FrameReader, FrameWriter
from cratemill.llm.token_files import read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_ROWS, create_documents_from_texts, generate_text
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [*" \n\t  　\x85\x1c\x00,.'1é😀—", " the", "'s", "A", "<|endoftext|>"]


def get_tokenizer_path(name="byte_bpe_50k"):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@cache
def tokenizer_and_encoder(name):
    path = get_tokenizer_path(name)
    return Tokenizer.from_file(path), Encoder(Path(path).read_text(encoding="utf-8"))


def encode_text(text, name="byte_bpe_50k"):
    return (
        tokenizer_and_encoder(name)[0].encode(text or "", add_special_tokens=False).ids
    )


def read_document_tokens(spark, token_dir, doc_ids=None):
    rows = read_token_files(spark, token_dir, doc_ids).collect()
    return sorted(
        (row.start, row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = tokenizer_and_encoder(name)[1].encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        encode_text(t, name) for t in texts
    ]


def test_encoding_is_unchanged_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 100)
    encoder = Encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    for text in (generate_text(seed, 2000) for seed in range(3)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(text)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, odd_docs, tmp_path, end_id
):
    token_dir = str(tmp_path / "two words")
    manifest_df = write_token_files(
        odd_docs, token_dir, get_tokenizer_path(), end_id=end_id, file_text_bytes=500
    )
    offsets, doc_ids, ids = zip(*read_document_tokens(spark, token_dir))
    assert manifest_df.count() > 2
    assert_same_rows(
        zip(doc_ids, ids),
        [(n, encode_text(text) + [end_id]) for n, text, _ in EDGE_CASE_ROWS],
    )
    assert doc_ids == (None, None, None, -5, 1, 1, 1, 2, 3, 4, 6, 7, 2**62)
    assert offsets == tuple(accumulate(map(len, ids[:-1]), initial=0))


def test_decompresses_only_requested_frames_and_detects_corruption(spark, out_dir):
    texts = [generate_text(seed, 100) for seed in range(3)]
    (entry,) = write_token_files(
        create_documents_from_texts(spark, texts), out_dir, get_tokenizer_path()
    ).collect()
    path, (_, second, third) = Path(out_dir, entry.file), read_document_tokens(
        spark, out_dir
    )
    file_bytes = bytearray(path.read_bytes())
    decompressed = (
        ZstdDecompressor()
        .stream_reader(bytes(file_bytes), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        n for t in texts for n in encode_text(t) + [0]
    ]

    # Simulate corruption in the first frame and a partial file left by a failed task.
    file_bytes[40] ^= 1
    path.write_bytes(file_bytes)
    Path(out_dir, "tokens-unfinished.zst").write_bytes(file_bytes[:50])
    assert read_document_tokens(spark, out_dir, [2, 1, 99]) == [second, third]
    with pytest.raises(PythonException, match="DamagedFileError"):
        read_document_tokens(spark, out_dir, [0])


def test_bit_flips_and_truncation_never_return_wrong_data():
    sink = pa.BufferOutputStream()
    payloads = [b"first " * 9, b"second"]
    writer = FrameWriter(sink, 3)
    writer.add(payloads)
    writer.finish(b"note")
    intact = sink.getvalue().to_pybytes()

    def try_read(file_bytes):
        try:
            reader = FrameReader(pa.BufferReader(file_bytes))
            return (
                reader.note,
                reader.sizes.tolist(),
                [reader.read(frame) for frame in (0, 1)],
            )
        except DamagedFileError:
            return None

    assert try_read(intact) == (b"note", [54, 6], payloads)
    for offset, byte in enumerate(intact):
        assert try_read(intact[:offset]) is None
        corrupted = intact[:offset] + bytes([byte ^ 4]) + intact[offset + 1 :]
        assert try_read(corrupted) in (None, try_read(intact))


def test_handles_empty_input_and_rejects_existing_output(spark, no_docs, out_dir):
    assert write_token_files(no_docs, out_dir, get_tokenizer_path()).collect() == []
    assert read_document_tokens(spark, out_dir) == []
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, out_dir, get_tokenizer_path())
