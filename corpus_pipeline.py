"""Corpus pipeline from raw documents to token IDs: clean, deduplicate, redact, mix and tokenize.

Every stage takes a SparkSession, the previous stage's output and the input table directory. All
stages but the last preserve the input columns. See each operator for how it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from nightsky.llm import mixing, quality_rules
from nightsky.llm.jaccard import JaccardJoin
from nightsky.llm.pii import fit_pii
from nightsky.llm.pii_examples import generate_synthetic_examples
from nightsky.llm.queries import SOURCE_WEIGHTS, bpe_digests, read_corpus_table
from nightsky.sources.scratch import create_scratch_folder, temporary_tables


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip lines repeated within a source, and drop documents that are short, repetitive or mostly boilerplate."""
    return _refresh_char_count(quality_rules.filter_documents(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return JaccardJoin(shingle_words=5, min_percent=80).deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII (addresses, numbers and secrets) with its entity type."""
    return _refresh_char_count(fit_pii(generate_synthetic_examples(spark)).redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source by its weight. Copies of a document keep the original ID."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and of the decoded text."""
    return bpe_digests(docs)


STAGES = [
    ("quality_rules", remove_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's Parquet output is deleted once the next one is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = create_scratch_folder(spark, name)
        with temporary_tables():
            stage(spark, docs, sf_dir).write.parquet(output.path)
        if previous_output:
            previous_output.discard()
        docs = spark.read.parquet(output.path)
        previous_output = output
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )
