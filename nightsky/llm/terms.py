"""Extract hashed terms from a batch of texts: lower-cased words, plus fixed-length prefixes used as stems.

Prefix stems let a model generalise across the inflected forms of a word, in any language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

STEM_LENGTHS = (4, 5, 6, 7)


class TermCounts(NamedTuple):
    """A sparse document-term matrix in COO format.

    The term with hash `terms[columns[i]]` occurs `counts[i]` times in text `rows[i]`.
    """

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    terms: np.ndarray


def count_terms(texts: pa.Array, terms: np.ndarray | None = None) -> TermCounts:
    """Count the hashed `terms` in each text, or all terms by default. Each distinct token is analysed once."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    token_indices, hashes = _extract_terms(encoded.dictionary)
    terms = np.unique(hashes) if terms is None else terms
    columns = pc.index_in(hashes, pa.array(terms))
    offsets = np.searchsorted(
        token_indices[np.asarray(columns.is_valid())],
        np.arange(len(encoded.dictionary) + 1),
    )
    token_columns = pa.LargeListArray.from_arrays(offsets, columns.drop_null()).take(
        encoded.indices
    )
    rows = (
        tokens.value_parent_indices()
        .take(token_columns.value_parent_indices())
        .to_numpy()
    )
    packed_keys, counts = np.unique(
        rows << 32 | token_columns.flatten().to_numpy(), return_counts=True
    )
    return TermCounts(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, terms)


def _extract_terms(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the source token index and the hash of every term, ordered by token index."""
    token_words = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+")
    words = token_words.flatten()
    token_indices = []
    hashes = []
    lengths = pc.utf8_length(words).to_numpy()
    for stem_length in (0, *STEM_LENGTHS):
        is_long_enough = lengths >= max(stem_length, 1)
        encoded = pc.utf8_slice_codeunits(
            words.filter(is_long_enough), 0, stem_length or None
        ).dictionary_encode()
        term_hashes = [
            xxhash.xxh3_64_intdigest(term, stem_length)
            for term in encoded.dictionary.cast(pa.binary()).to_pylist()
        ]
        hashes.append(
            np.array(term_hashes, np.uint64).view(np.int64)[encoded.indices.to_numpy()]
        )
        token_indices.append(
            token_words.value_parent_indices().to_numpy()[is_long_enough]
        )
    token_indices = np.concatenate(token_indices)
    hashes = np.concatenate(hashes)
    order = np.argsort(token_indices, kind="stable")
    return token_indices[order], hashes[order]
