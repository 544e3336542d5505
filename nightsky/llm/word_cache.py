"""Tokenize batches of texts with a cache, so that each distinct word is encoded once."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

# The byte-level BPE pre-tokenization regex. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Bytes that cannot start whitespace: all except space, control codes and the UTF-8 lead bytes of other Unicode spaces.
_STARTS_WORD = np.ones(256, bool)
_STARTS_WORD[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


class WordCache:
    """Caches the token ids of about `max_words` words for an encoder that pre-tokenizes with `SPLIT_PATTERN`.

    That pattern always splits before the last whitespace character preceding a word, after that
    character unless it is a plain space, and before punctuation that follows a letter. Splitting
    a text at those boundaries cannot change its token ids.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        max_words: int = 300_000,
    ):
        self._encode = encode
        self._max_words = max_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        words, word_offsets = _split_into_words(texts.cast(pa.large_string()))
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = pa.array(
            self._encode(encoded.dictionary[n_cached:].to_pylist()), TOKEN_IDS_TYPE
        )
        all_ids = pa.concat_arrays([self._ids, new_ids])
        # Evict the newest entries on overflow, since the words seen first tend to be the most frequent.
        n_retained = (
            len(all_ids)
            if len(all_ids) <= self._max_words
            else self._max_words * 3 // 4
        )
        self._words, self._ids = encoded.dictionary[:n_retained], all_ids[:n_retained]
        ids_per_word = all_ids.take(encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )


def _split_into_words(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Return all words in order and their list offsets: each text's first word index, then the total word count."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data_buffer = data_buffer[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    data = np.frombuffer(data_buffer, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    whitespace_pos = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    whitespace_pos = whitespace_pos[~is_boundary[whitespace_pos + 1]]
    whitespace_pos = whitespace_pos[_STARTS_WORD[data[whitespace_pos + 1]]]
    is_boundary[whitespace_pos] = True
    is_boundary[whitespace_pos[data[whitespace_pos] == ord("\n")] + 1] = True
    punctuation_pos = np.flatnonzero(_IS_PUNCTUATION[data])
    is_boundary[punctuation_pos[_IS_LETTER[data[punctuation_pos - 1]]]] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    ), np.searchsorted(boundaries, offsets)
