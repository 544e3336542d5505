"""Store a tokenized corpus in binary files that support random access to any token.

The folder contains `data/*.dac` and a Parquet `manifest` with each file's name, its `start` offset in
the corpus and its `n_tokens`. Only files in the manifest are read: every task attempt writes unique
file names and Spark commits the manifest, so orphan files from a lost executor are ignored.

The file layout is little-endian: "DAC1", the document count (u32), one record per document, then the token
ids encoded with `addressable_codes`. Tasks write through PyArrow, which must support the folder's file system.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nightsky.llm import addressable_codes
from nightsky.llm.addressable_codes import CodeReader
from nightsky.llm.batches import (
    SLICE_BYTES,
    broadcast_with_worker_cache,
    iter_text_slices,
    small_batches,
)
from nightsky.llm.columns import CLEAN_TEXT_SQL
from nightsky.llm.ordering import with_running_totals
from nightsky.llm.word_cache import TOKEN_IDS_TYPE, WordCache
from nightsky.sources.folder import Folder
from nightsky.sources.scratch import materialize, temporary_tables

_MAGIC = b"DAC1"
_HEADER_BYTES = 8
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")]
)
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint"

# Batch size, in tokens, for lookups and decoding.
_TOKENS_PER_BATCH = 1 << 20


class TokenFile:
    """Reader for an open token file, exposing its document records and random access to its token ids."""

    def __init__(self, file: pa.NativeFile):
        header = file.read_at(_HEADER_BYTES, 0)
        if not header.startswith(_MAGIC):
            raise ValueError("not a token file")
        self._file = file
        self._record_bytes = (
            int.from_bytes(header[len(_MAGIC) :], "little") * _DOCUMENT_DTYPE.itemsize
        )
        self.ids = CodeReader(file.read_at, _HEADER_BYTES + self._record_bytes)

    def documents(self) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(self._record_bytes, _HEADER_BYTES), _DOCUMENT_DTYPE
        )


@temporary_tables()
def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = 4 << 20,
) -> None:
    """Tokenize each `text` without truncation, append `end_id`, and write to the new folder `path` in `doc_id` order.

    Null text is treated as empty, and special token strings are encoded as ordinary text. Rows with
    a null `doc_id` sort first. Rows with a duplicate `doc_id` are all written, ordered by text hash.
    Files roll over at a document boundary soon after `tokens_per_file`. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if Folder(spark, path).exists():
        raise FileExistsError(path)
    filesystem, data_dir = _resolve_data_folder(spark, path)
    filesystem.create_dir(data_dir)
    get_encoder = broadcast_with_worker_cache(
        spark, _build_encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_batches = _tokenize_batches(
            batches, get_encoder(), end_id, min(tokens_per_file, SLICE_BYTES)
        )
        for file_index, (records, ids) in enumerate(
            _coalesce_batches(token_batches, tokens_per_file)
        ):
            file_name = f"{partition_id:08d}-{file_index:06d}-{uuid.uuid4().hex}.dac"
            with filesystem.open_output_stream(f"{data_dir}/{file_name}") as file:
                file.write(
                    _MAGIC + len(records).to_bytes(4, "little") + records.tobytes()
                )
                file.write(addressable_codes.encode(ids))
            yield pa.record_batch({"file": [file_name], "n_tokens": [len(ids)]})

    sort_keys = ["doc_id", xxhash64("text")]
    texts_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{CLEAN_TEXT_SQL} AS text"
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files_df = sorted_df.mapInArrow(write_partition, "file string, n_tokens bigint")
    # Materialize first: sorting samples its input, which would otherwise write the files a second time.
    with small_batches(spark):
        manifest_df, _ = with_running_totals(
            materialize(files_df), ["file"], "n_tokens"
        )
    manifest_df.selectExpr(
        "file", "n_tokens_before AS start", "n_tokens"
    ).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids`, with `ids` packed as little-endian uint32."""
    filesystem, data_dir = _resolve_data_folder(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(f"{data_dir}/{entry['file']}") as file:
                yield from _decode_file(TokenFile(file), entry["start"])

    manifest_df = read_manifest(spark, path)
    # Repartition explicitly: each tiny manifest row expands to a whole file, so Spark cannot size these tasks itself.
    files_df = manifest_df.repartitionByRange(max(manifest_df.count() // 2, 1), "start")
    return files_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the `token` at each distinct corpus `position` by random access. Out-of-range positions are dropped."""
    filesystem, data_dir = _resolve_data_folder(positions.sparkSession, path)

    def look_up_tokens(group: pa.Table) -> pa.Table:
        with filesystem.open_input_file(f"{data_dir}/{group['file'][0]}") as file:
            ids = TokenFile(file).ids
            start = group["start"][0].as_py()
            tokens = [
                ids[position - start] for position in group["position"].to_pylist()
            ]
        return pa.table({"position": group["position"], "token": tokens})

    bins_sql = f"explode(sequence(start div {_TOKENS_PER_BATCH}, (start + n_tokens) div {_TOKENS_PER_BATCH})) AS stretch"
    return (
        positions.selectExpr(
            "bigint(position) AS position",
            f"position div {_TOKENS_PER_BATCH} AS stretch",
        )
        .distinct()
        .join(
            read_manifest(positions.sparkSession, path).selectExpr("*", bins_sql),
            "stretch",
        )
        .filter("position >= start AND position < start + n_tokens")
        .groupBy("file", "stretch")
        .applyInArrow(look_up_tokens, "position bigint, token bigint")
    )


def _resolve_data_folder(
    spark: SparkSession, path: str
) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri((Folder(spark, path) / "data").arrow_uri())


def _build_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text-to-ids encoder with the tokenizers library, using `WordCache` if the tokenizer is compatible."""
    # Each Spark task has a single core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    # In a byte-level vocabulary, a token has one character for each byte.
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_words(words: list[str]) -> pa.ListArray:
        chunks = ([words[start : start + 256]] for start in range(0, len(words), 256))
        encodings = (
            tokenizer.encode_batch_fast(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encodings), np.int32
        )
        word_ends = pc.binary_length(pa.array(words, pa.string())).to_numpy().cumsum()
        return pa.ListArray.from_arrays(
            np.append(0, token_lengths[ids].cumsum().searchsorted(word_ends, "right")),
            ids,
        )

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            (
                tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            ),
            TOKEN_IDS_TYPE,
        )

    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_by_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    preserves_text = (
        not pre_tokenizer.get("add_prefix_space") and not config["normalizer"]
    )
    has_affixes = any(
        config["model"].get(key)
        for key in ("continuing_subword_prefix", "end_of_word_suffix")
    )
    is_lossless = not has_affixes and None not in map(
        tokenizer.token_to_id, ByteLevel.alphabet()
    )
    if (
        splits_by_regex
        and preserves_text
        and is_lossless
        and all(token["special"] for token in config["added_tokens"])
    ):
        return WordCache(encode_words).encode
    return encode_texts


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
    max_bytes: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document records and token ids for each successive chunk of documents."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], max_bytes)
    ):
        ids = encode(chunk["text"])
        lengths = ids.value_lengths().to_numpy()
        records = np.empty(len(chunk), _DOCUMENT_DTYPE)
        records["doc_id"], records["id_is_null"] = (
            chunk["doc_id"].fill_null(0),
            chunk["doc_id"].is_null(),
        )
        records["n_tokens"] = lengths + 1
        yield records, np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), end_id)


def _coalesce_batches(
    batches: Iterable[tuple[np.ndarray, np.ndarray]], min_tokens: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate consecutive batches until they reach `min_tokens`. The last result may be smaller."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(len(ids) for _, ids in buffered) >= min_tokens:
            combined, buffered = tuple(map(np.concatenate, zip(*buffered))), []
            yield combined
    if buffered:
        yield tuple(map(np.concatenate, zip(*buffered)))


def _decode_file(file: TokenFile, file_start: int) -> Iterator[pa.RecordBatch]:
    documents = file.documents()
    batch_indices = (
        np.cumsum(documents["n_tokens"], dtype=np.int64) // _TOKENS_PER_BATCH
    )
    start = 0
    for records in np.split(documents, np.flatnonzero(np.diff(batch_indices)) + 1):
        offsets = np.append(0, np.cumsum(records["n_tokens"], dtype=np.int64))
        ids = file.ids.read(start, start + int(offsets[-1])).astype("<u4", copy=False)
        buffers = [
            None,
            pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    records["doc_id"].copy(), mask=records["id_is_null"].copy()
                ),
                "start": file_start + start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(pa.binary(), len(records), buffers),
            }
        )
        start += len(ids)
