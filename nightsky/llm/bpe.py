"""Byte-level BPE tokenization of a text column in one shuffle-free pass, producing the same ids as tiktoken.

The DataFrame functions preserve all rows and columns, overwriting any column named like an output column.
Only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from nightsky.llm.batches import broadcast_with_worker_cache, iter_text_slices
from nightsky.llm.columns import CLEAN_TEXT_SQL
from nightsky.llm.transducer import MergeTable, StreamDecoder, Transducer
from nightsky.llm.word_cache import SPLIT_PATTERN, WordCache


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE rank file in which each line holds a base64-encoded token and its rank."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Tokenize the full `text` into an `ids` column, without special tokens. Null text yields an empty array."""
    get_encoder = broadcast_with_worker_cache(
        documents.sparkSession, _build_encoder, ranks
    )

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, get_encoder())

    return documents.withColumn("ids", encode_udf(expr(CLEAN_TEXT_SQL)))


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null arrays give empty text; unknown ids and invalid UTF-8 give U+FFFD."""
    get_decoder = broadcast_with_worker_cache(df.sparkSession, StreamDecoder, ranks)

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_batch(ids.fill_null([]), get_decoder())

    return df.withColumn("decoded", decode_udf("ids"))


def encode_and_decode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Apply `encode` followed by `decode`, using one Python worker instead of two."""
    get_encoder, get_decoder = (
        broadcast_with_worker_cache(documents.sparkSession, factory, ranks)
        for factory in (_build_encoder, StreamDecoder)
    )

    @arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, get_encoder()):
            yield pa.StructArray.from_arrays(
                [ids, _decode_batch(ids, get_decoder())], ["ids", "decoded"]
            )

    result = documents.withColumn("ids", round_trip_udf(expr(CLEAN_TEXT_SQL)))
    return result.withColumns({"ids": col("ids.ids"), "decoded": col("ids.decoded")})


def _build_encoder(ranks: dict[bytes, int]) -> WordCache:
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    encode_pieces = Transducer(MergeTable(ranks)).encode

    def encode_words(words: list[str]) -> pa.ListArray:
        pieces = pa.array(map(pretokenize, words), pa.list_(pa.binary()))
        ids = encode_pieces(pieces.values.to_pylist())
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    return WordCache(encode_words, max_words=60_000)


def _encode_batches(
    batches: Iterator[pa.Array], encoder: WordCache
) -> Iterator[pa.ListArray]:
    return (
        encoder.encode(texts[row_slice])
        for texts in batches
        for row_slice in iter_text_slices(texts, 2 << 20)
    )


def _decode_batch(id_lists: pa.ListArray, decoder: StreamDecoder) -> pa.Array:
    return pa.array(
        (
            decoder.feed(ids.values.fill_null(-1).to_numpy(), final=True)
            for ids in id_lists
        ),
        pa.string(),
    )
