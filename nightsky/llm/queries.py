"""Queries that run each corpus operator with its production settings on the full tables in a folder."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightsky.llm import bpe, mixing, quality_rules, token_files
from nightsky.llm.compression import fit_compression
from nightsky.llm.jaccard import JaccardJoin
from nightsky.llm.neighbours import build_index
from nightsky.llm.pii import fit_pii
from nightsky.llm.pii_candidates import BASE_RULES
from nightsky.llm.pii_examples import generate_synthetic_examples
from nightsky.llm.sharding import write_shards
from nightsky.llm.toxicity import fit_toxicity
from nightsky.sources.scratch import create_scratch_folder
from nightsky.sources.tables import table_path

# Assigned round-robin to the sources, sorted in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, flagging scores >= 0.7. Labels for a third of the ids are held out."""
    return _fit_and_score(
        spark, folder, fit_toxicity, "toxic", "crc32(string(doc_id)) % 3 = 1", 0.7
    )


def addressable_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, token count and checksum."""
    path = create_scratch_folder(spark, "tokens").path
    documents = read_corpus_table(spark, folder, "documents")
    token_files.write_tokens(
        documents, path, _tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    return token_files.read_tokens(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, with at most three copies each."""
    sizes_df = mixing.document_sizes(read_corpus_table(spark, folder, "documents"))
    allocated_df = mixing.allocate_copies(
        sizes_df, mixing.compute_source_rates(sizes_df, SOURCE_WEIGHTS)
    )
    return allocated_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of documents whose three-word shingles have Jaccard similarity >= 90%."""
    return JaccardJoin(shingle_words=3, min_percent=90).components(
        read_corpus_table(spark, folder, "documents")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules after per-source boilerplate removal."""
    evaluated_df = quality_rules.apply_rules(
        read_corpus_table(spark, folder, "documents")
    )
    return evaluated_df.select(
        "doc_id", *quality_rules.STATISTIC_COLUMNS, *quality_rules.VERDICT_COLUMNS
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    return bpe_digests(
        read_corpus_table(spark, folder, "documents"), tokenizer_dir
    ).drop("ids")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding, with the probe count tuned for 0.97 recall."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    index = build_index(embeddings)
    return index.search(
        embeddings.filter("vec_id % 100 = 0"), 10, index.probes_for_recall(10, 0.97)
    )


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write eight shards clustered by language, source and length, and read back each document's location."""
    documents = read_corpus_table(spark, folder, "documents")
    return write_shards(
        documents,
        create_scratch_folder(spark, "shards").path,
        ("lang", "source", "n_chars"),
        8,
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, accepting scores >= 0.3. Labels for a fifth of the ids are held out."""
    return _fit_and_score(
        spark, folder, fit_compression, "quality", "crc32(string(doc_id)) % 5 = 0", 0.3
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts and digest of each document's base-rule PII matches, and all its spans as kind:start:stop."""
    format_spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.stop)), ',')".format
    spans_df = fit_pii(generate_synthetic_examples(spark)).find(
        read_corpus_table(spark, folder, "documents")
    )
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_RULES
        ),
        f"sha2({format_spans_sql(f'filter(spans, span -> span.kind IN {tuple(BASE_RULES)})')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table_name))


def bpe_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's token `ids` in the 50k vocabulary, their count, and digests of the ids and decoded text."""
    ranks = bpe.read_ranks(_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return bpe.encode_and_decode(documents.select("doc_id", "text"), ranks).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def _tokenizer_path(filename: str, folder: str | None) -> str:
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / filename)


def _fit_and_score(
    spark: SparkSession,
    folder: str,
    fit_model: Callable,
    label_col: str,
    holdout_predicate: str,
    threshold: float,
) -> DataFrame:
    documents, labels = (
        read_corpus_table(spark, folder, table_name)
        for table_name in ("documents", "labels")
    )
    model = fit_model(
        documents,
        labels.filter(f"NOT ({holdout_predicate})").select(
            "doc_id", col(label_col).alias("label")
        ),
    )
    return model.score(documents).selectExpr(
        "doc_id",
        f"({holdout_predicate}) IS TRUE AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
    )
