"""End-to-end tests for the predefined queries and the corpus pipeline."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from nightsky.llm import queries
from nightsky.llm.bpe import read_ranks
from nightsky.llm.definitions import JACCARD_COMPONENTS_SQL, QUALITY_VERDICTS_SQL
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
    tokenizer_path,
)
from tests.llm.test_bpe import make_reference_encoding
from tests.llm.test_mixing import reference_capped_targets
from tests.llm.test_neighbours import brute_force_knn
from tests.llm.test_pii import find_reference_spans


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assert_no_python_in_plan(df):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD",
        df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.fixture(scope="module")
def texts(data_dir):
    docs_pdf = pd.read_parquet(f"{data_dir}/documents.parquet")
    return dict(sorted(zip(docs_pdf.doc_id, docs_pdf.text.fillna(""))))


def test_token_files_match_tokenizer_output(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    start = 0
    expected = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.addressable_tokens(spark, data_dir).collect()) == expected


def test_bpe_digests_match_tiktoken(spark, data_dir, texts):
    encode = make_reference_encoding(
        read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    ).encode_ordinary
    encoded = ((doc_id, text, encode(text)) for doc_id, text in texts.items())
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert sorted(queries.bpe_round_trip(spark, data_dir).collect()) == expected


def test_jaccard_components_match_reference_sql(spark, data_dir):
    expected = duckdb.read_parquet(f"{data_dir}/documents.parquet").query(
        "documents", JACCARD_COMPONENTS_SQL
    )
    result_df = queries.jaccard_components(spark, data_dir).select(expected.columns)
    assert sorted(result_df.collect()) == sorted(expected.fetchall())


def test_source_mix_allocates_full_word_budget(spark, data_dir, texts):
    result_df = queries.source_mix(spark, data_dir)
    mix_pdf = result_df.toPandas()
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    sources_pdf = (
        mix_pdf.groupby("source", dropna=False)
        .agg({"size": "sum", "taken": "sum", "target": "max"})
        .reset_index()
    )
    targets = reference_capped_targets(
        dict(sources_pdf["size"]), {i: (5, 2, 1)[i % 3] for i in sources_pdf.index}
    )
    assert dict(sources_pdf.target) == pytest.approx(targets) and dict(
        sources_pdf.taken
    ) == pytest.approx(targets, rel=0.1)
    assert_no_python_in_plan(result_df)


def test_shards_are_balanced_contiguous_and_contain_each_document_once(
    spark, data_dir, texts
):
    rows = queries.hilbert_shards(spark, data_dir).collect()
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in contents.items()
    ]
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert all(
        slots == list(range(len(slots))) and abs(len(slots) - len(rows) / 8) < 1
        for slots in slots_by_shard
    )


def test_quality_verdicts_match_reference_sql(spark, data_dir):
    result_df = queries.quality_verdicts(spark, data_dir)
    expected = duckdb.read_parquet(f"{data_dir}/documents.parquet").query(
        "documents", QUALITY_VERDICTS_SQL
    )
    assert result_df.columns == expected.columns and sorted(
        result_df.collect()
    ) == sorted(expected.fetchall())
    assert_no_python_in_plan(result_df)


def test_pii_digests_match_reference_rules(spark, data_dir, texts):
    result_df = queries.personal_data(spark, data_dir)
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(
            ",".join(serialized_spans)
        ) and row.spans.startswith(",".join(serialized_spans))
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
    assert_no_python_in_plan(result_df)


@pytest.mark.parametrize(
    ("query", "label", "modulus", "remainder", "least_area"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.85),
        (queries.compression_quality, "quality", 5, 0, 0.95),
    ],
)
def test_classifiers_reach_minimum_auc_on_holdout(
    spark, data_dir, query, label, modulus, remainder, least_area
):
    scores_pdf = query(spark, data_dir).toPandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(i).encode()) % modulus == remainder for i in scores_pdf.doc_id
    ]
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    positives, negatives = (
        holdout_pdf.score[holdout_pdf[label] == value].to_numpy() for value in (1, 0)
    )
    assert (positives[:, None] > negatives).mean() >= least_area


def test_nearest_neighbours_reach_target_recall(spark, data_dir):
    embeddings_pdf = pd.read_parquet(f"{data_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    embeddings_pdf = embeddings_pdf[
        [
            vector is not None and np.isfinite(vector).all() and vector.any()
            for vector in embeddings_pdf.embedding
        ]
    ]
    ids = embeddings_pdf.vec_id.to_numpy()
    nearest = brute_force_knn(
        np.stack(embeddings_pdf.embedding).astype(float), np.flatnonzero(ids % 100 == 0)
    )
    expected = {
        (ids[query_idx], ids[neighbour_idx])
        for query_idx, _, neighbour_idx, _ in nearest
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, data_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = [
        (100 + i, f"{generate_text(100 + i)}\nAll rights reserved") for i in range(10)
    ]
    # The email address is synthetic.
    rows += [
        (200, f"{generate_text(200)} jo@example.org"),
        (201, f"{generate_text(200)} too"),
        *make_edge_case_rows(),
    ]
    documents(spark, [row[:2] for row in rows], clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = {100 + i: generate_text(100 + i) for i in range(10)}
    expected |= {
        200: f"{generate_text(200)} [EMAIL]",
        20: generate_text(0, 60_000),
        21: generate_text(1),
        None: generate_text(2),
    }
    result = (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    assert Counter(map(tuple, result)) == Counter(
        (doc_id, sha256(text)) for doc_id, text in expected.items()
    )
