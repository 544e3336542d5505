import random
from collections import Counter

import pyarrow as pa
import pytest
import regex
import xxhash

from nightsky.llm.compression import fit_compression
from nightsky.llm.learning import sample_per_label
from nightsky.llm.terms import STEM_LENGTHS, count_terms
from nightsky.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
)


def holdout_accuracy(spark, fit, texts, labels, **fit_kwargs):
    docs_df = documents(spark, enumerate(texts))
    model = fit(
        docs_df,
        make_labels_df(spark, [(i, label) for i, label in enumerate(labels) if i % 3]),
        **fit_kwargs,
    )
    scores = model.score(docs_df.filter("doc_id % 3 = 0")).collect()
    return sum((row.score >= 0.5) == labels[row.doc_id] for row in scores) / len(scores)


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    # Each synthetic insult is toxic for only one fictional group, so no single word predicts the label.
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(900)]
    texts = [
        f"{('grubs', 'gnats')[a]} {generate_text(i, 15)} {('Elves', 'Gnomes')[b]}!"
        for i, (a, b) in enumerate(pairs)
    ]
    labels = [int(a == b) for a, b in pairs]
    assert holdout_accuracy(spark, fit_toxicity, texts, labels) > 0.95
    assert holdout_accuracy(spark, fit_toxicity, texts, labels, rank=0) < 0.65


def test_detects_toxic_term_at_end_of_long_text(spark):
    rows = [
        (i, generate_text(i, 30 + 7 * i) + " grubs" * (i % 5 == 0)) for i in range(300)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        make_labels_df(spark, [(i, int(i % 5 == 0)) for i in range(300)]),
    )
    long_text = generate_text(-1, 50_000)
    scores = dict(
        model.score(
            documents(spark, [(0, long_text), (1, long_text + " GRUBS.")])
        ).collect()
    )
    assert scores[0] < 0.3 and scores[1] > 0.7


def test_compression_classifier_separates_low_quality_text_from_prose(spark):
    # Synthetic low-quality text: all caps, navigation menus and a single repeated word.
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda t: t[:6] * 90,
    ]
    labels = [int(i % 4 > 0) for i in range(600)]
    texts = [
        (
            generate_text(i, 40 + i)
            if is_clean
            else corruptions[i // 12 % 3](generate_text(i, 40 + i))
        )
        for i, is_clean in enumerate(labels)
    ]
    assert (
        holdout_accuracy(spark, fit_compression, texts, labels, max_per_class=200)
        > 0.97
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_compression])
def test_scores_edge_case_rows(spark, fit):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    edge_case_labels = [
        (0, 1),
        (1, 0),
        (3, None),
        (4, 7),
        (5, 0),
        (5, 1),
        (20, 0),
        (21, 1),
        (None, 1),
        (99, 0),
    ]
    scores = (
        fit(docs_df, make_labels_df(spark, edge_case_labels))
        .score(docs_df)
        .select("doc_id", "score")
        .collect()
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[0] == dict(scores)[1]


@pytest.mark.parametrize("fit", [fit_toxicity, fit_compression])
def test_score_defaults_to_one_half_without_labels(spark, fit):
    model = fit(documents(spark, []), make_labels_df(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(documents(spark, [(1, "some text")])).first().score == 0.5


def test_per_label_sample_is_capped_and_weighted(spark):
    docs_df = documents(spark, [(i % 50, f"text {i}") for i in range(200)])
    sample_df, weights = sample_per_label(
        docs_df, make_labels_df(spark, [(i, int(i < 5)) for i in range(50)]), 9
    )
    assert dict(sample_df.groupBy("label").count().collect()) == {0: 9, 1: 5}
    assert weights.tolist() == [5, 1]


def test_count_terms_counts_words_and_stems():
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "Grubby GRUBS, grub-grubs!",
        generate_text(0, 500),
    ]
    expected = Counter(
        (
            row,
            xxhash.xxh3_64_intdigest(word[: stem_length or None].encode(), stem_length),
        )
        for row, text in enumerate(texts)
        for word in regex.findall(r"[\pL\pM\pN]+", text.lower())
        for stem_length in (0, *STEM_LENGTHS)
        if len(word) >= stem_length
    )
    rows, columns, counts, terms = count_terms(pa.array(["left out", *texts])[1:])
    assert dict(zip(zip(rows, terms.view("uint64")[columns]), counts)) == expected
