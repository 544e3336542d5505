"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from nightsky.llm.boosting import fit_trees
from nightsky.llm.pii import fit_pii
from nightsky.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import assert_columns_preserved, documents, make_edge_case_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    candidates = (
        (kind, m, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_synthetic_examples(spark))


def test_base_spans_match_reference_rules(spark, model):
    rng = random.Random(0)
    fragments = [*"@@..-+ 0(_%😀é\n", "a@b.c", "x", "256", "1.2.3.4", "000000000007"]
    fragments += ["4111 1111 1111 1111", "+1 555 010 0199"]
    rows = [
        *make_edge_case_rows(),
        *((100 + i, "".join(rng.choices(fragments, k=i % 40))) for i in range(1500)),
    ]
    result = model.find(documents(spark, rows, clashing=True)).collect()
    assert len(result) == len(rows)
    for row in result:
        assert [
            span[:3] for span in row.spans if span.kind in REFERENCE_RULES
        ] == find_reference_spans(row.text)
    assert_columns_preserved(result)


def test_redacts_additional_pii_based_on_context_and_format(spark, model):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    expected = {
        f'then token = "{key}" follows': 'then token = "[SECRET]" follows',
        f"fixed in commit {key} today": f"fixed in commit {key} today",
        "Please call 202 555 0143 soon": "Please call [LOCAL_PHONE] soon",
        "Your order 202 555 0143 shipped": "Your order 202 555 0143 shipped",
        "ask jane [at] example [dot] org now": "ask [MAILBOX] now",
        "row 12 4111111111111111 ends": "row 12 [CARD_NUMBER] ends",
        "😀 renée.x@example.org﻿ and 10.0.0.1": "😀 [MAILBOX]﻿ and [IP]",
        "a@example.org, +1 (202) 555-0143": "[EMAIL], [PHONE]",
        "On 2019-11-05 at 12:30:45, version 3.": "On 2019-11-05 at 12:30:45, version 3.",
        "": "",
        None: None,
    }
    redacted = model.redact(
        documents(spark, enumerate(expected), clashing=True)
    ).collect()
    assert [row.text for row in sorted(redacted)] == list(expected.values())
    assert_columns_preserved(redacted)


def test_recall_and_false_positive_rate_on_unseen_examples(spark, model):
    rows = model.find(
        generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
            "spans", "truth"
        )
    ).collect()
    positives = [(row.truth[0], row.spans) for row in rows if row.truth]
    detected = [
        any(
            span.start <= true_span.start and span.stop >= true_span.stop
            for span in spans
        )
        for true_span, spans in positives
    ]
    false_positives = [
        any(span.kind not in REFERENCE_RULES for span in row.spans)
        for row in rows
        if not row.truth
    ]
    assert np.mean(detected) > 0.97 and np.mean(false_positives) < 0.03


def test_redact_handles_long_character_runs_and_many_spans(spark, model):
    long_runs = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "+1" + " " * 200_000,
    ]
    rows = model.redact(
        documents(spark, enumerate([*long_runs, "é a@b.org" * 20_000]))
    ).collect()
    texts = [row.text for row in sorted(rows)]
    assert texts[2:] == [long_runs[2], "[EMAIL]", long_runs[4], "é [EMAIL]" * 20_000]
    assert model.redact(documents(spark, [])).collect() == []


def test_boosted_tree_sql_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 9, (400, 3))
    labels = (features[:, 0] > 4) ^ (features[:, 1] > 2)
    trees = fit_trees(features, labels, n_trees=10)
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "f array<int>"
    )
    margins = [
        margin for (margin,) in features_df.selectExpr(trees.margin_sql("f")).collect()
    ]
    assert margins == pytest.approx(trees.margins(features))
    assert ((np.array(margins) > 0) == labels).all()
