"""Encode texts as token ids with the ``tokenizers`` library, caching the ids of each word."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from cratemill.llm.arrays import offsets
from cratemill.llm.tasks import chunk_slices
from cratemill.llm.words import byte_class_table

# The word cache stops growing at this size. Frequent words appear early, so they are still cached.
REMEMBERED_BYTES = 24 * 1024**2

_WORDS_PER_TEXT = 100
_BYTES_PER_CALL = 64 * 1024

# UTF-8 lead bytes that never start whitespace. The gaps exclude the lead bytes of Unicode spaces.
_PRINTABLE_LEAD_BYTE = np.frombuffer(
    byte_class_table(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]"), bool
)
_ASCII_LETTER = np.frombuffer(byte_class_table(rb"[A-Za-z]"), bool)


class Encoder:
    """Encodes full texts without special tokens, padding or truncation.

    A byte-level BPE tokenizer always starts a token at a space before a printable character, and at
    a comma or period after a letter. For these tokenizers, texts are split at those positions and
    each distinct word is encoded once, which gives the same ids several times faster. Other
    tokenizers receive the unsplit texts.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._by_word = _supports_per_word_encoding(self._tokenizer)
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_string())
        self._ids = self._encode_texts(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset. Nulls are treated as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self._by_word:
            encoded = self._encode_texts(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words, word_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        encoded = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[word_offsets]

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        """Look up the token ids of distinct ``words``, encoding only the cache misses."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_index = np.full(len(words), -1)
        cache_index[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        uncached_words = words.filter(cache_index < 0)
        cache_index[cache_index < 0] = len(self._words) + np.arange(len(uncached_words))
        ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        if self._words.nbytes + self._ids.nbytes < REMEMBERED_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_index)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode runs of words as single texts, then split the ids per word by byte offset."""
        data, starts = _to_byte_buffer(words)
        is_text_start = ~_is_word_start(data, starts)
        is_text_start[::_WORDS_PER_TEXT] = True
        ids = self._encode_texts(_split_at_offsets(data, starts[is_text_start])).values
        id_offsets = np.searchsorted(offsets(self._token_bytes[ids.to_numpy()]), starts)
        return pa.LargeListArray.from_arrays(id_offsets, ids)

    def _encode_texts(self, texts: pa.Array) -> pa.LargeListArray:
        lengths, ids = [], [np.empty(0, np.uint32)]
        for rows in chunk_slices(texts, _BYTES_PER_CALL):
            batch = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            lengths += map(len, batch_ids)
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
        return pa.LargeListArray.from_arrays(offsets(lengths), np.concatenate(ids))


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii() and not {*" ,."} & {*token.content}
            for token in added
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
    )


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts``, padded with two zeros, and each text's offset."""
    data = b"".join([*texts.cast(pa.large_binary()).to_pylist(), b"\0\0"])
    return np.frombuffer(data, np.uint8), offsets(pc.binary_length(texts).to_numpy())


def _is_word_start(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (data[positions] == ord(" ")) & _PRINTABLE_LEAD_BYTE[data[positions + 1]]


def _split_at_offsets(data: np.ndarray, splits: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` losslessly into words; also return the index of each text's first word."""
    data, text_starts = _to_byte_buffer(texts)
    spaces = np.flatnonzero(data == ord(" "))
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_split = np.zeros(len(data), bool)
    is_split[spaces] = _is_word_start(data, spaces)
    is_split[punctuation] = _ASCII_LETTER[data[punctuation - 1]]
    is_split[text_starts] = True
    splits = np.flatnonzero(is_split)
    return _split_at_offsets(data, splits), np.searchsorted(splits, text_starts)
