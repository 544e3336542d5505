"""Batch operations that convert texts to sorted sets of 64-bit shingle hashes, and summarise and compare those sets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BITMAP_WORDS = 32

# 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, n_words: int) -> pa.ListArray:
    """Hash each text's shingles of `n_words` words after ASCII lower-casing. A shorter text is a single shingle."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(pc.binary_length(words.flatten()), 0)
    encoded = words.flatten().filter(is_word).dictionary_encode()
    row_indices = words.value_parent_indices().filter(is_word).to_numpy()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    # Pad each text with zeros so that no shingle spans two texts.
    positions = np.arange(len(row_indices)) + row_indices * n_words
    padded = np.zeros(len(row_indices) + len(texts) * n_words, np.uint64)
    padded[positions] = word_hashes[encoded.indices.to_numpy()] | 1
    is_start = (padded[positions + n_words - 1] != 0) | (
        np.diff(row_indices, prepend=-1) != 0
    )
    starts = positions[is_start]
    row_indices = row_indices[is_start]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(n_words):
        hashes = (hashes ^ hashes >> 29 ^ padded[starts + offset]) * _HASH_MULTIPLIER
    return _build_sorted_sets(hashes.view(np.int64), row_indices, len(texts))


def fingerprints(sets: pa.ListArray) -> pa.Array:
    """Hash each set to a fingerprint. Uses 128 bits because a collision would merge unrelated documents."""
    return pa.array(
        [xxhash.xxh3_128_digest(values) for values in _to_numpy_arrays(sets)],
        pa.binary(),
    )


def filter_hash_prefix(sets: pa.ListArray, percent: int) -> pa.ListArray:
    """Keep the elements of each set that fall in the lowest `percent` of the hash range."""
    max_hash = (2**64 - 1) * percent // 100 - 2**63
    return pa.array(
        [
            values[: values.searchsorted(max_hash, "right")]
            for values in _to_numpy_arrays(sets)
        ],
        sets.type,
    )


def bitmaps(sets: pa.Array) -> pa.Array:
    """Build an XOR bitmap for each set, in which every element toggles one bit selected by its hash."""
    bits = (sets.flatten().to_numpy().view(np.uint64) >> 32) % (64 * BITMAP_WORDS)
    words = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    np.bitwise_xor.at(
        words, (sets.value_parent_indices().to_numpy(), bits // 64), 1 << bits % 64
    )
    return pa.ListArray.from_arrays(
        np.arange(len(sets) + 1) * BITMAP_WORDS, words.ravel().view(np.int64)
    )


def overlaps(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the intersection size of each pair of sets, which must be sorted and non-empty."""
    pairs = zip(_to_numpy_arrays(left), _to_numpy_arrays(right))
    return pa.array(
        [
            np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)
            for a, b in pairs
        ],
        pa.int64(),
    )


def _to_numpy_arrays(sets: pa.ListArray) -> list[np.ndarray]:
    values = sets.values.to_numpy()
    return [values[start:stop] for start, stop in pairwise(sets.offsets.to_numpy())]


def _build_sorted_sets(
    values: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    for start, stop in pairwise(np.searchsorted(row_indices, np.arange(n_rows + 1))):
        values[start:stop].sort()
    is_first = (np.diff(values, prepend=0) != 0) | (
        np.diff(row_indices, prepend=-1) != 0
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices[is_first], np.arange(n_rows + 1)), values[is_first]
    )
