from collections import Counter

import pytest

from nightsky.llm import mixing
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    split_words,
)


def reference_capped_targets(sizes, weights):
    """Cap targets at 3x the source size and redistribute the excess by weight until none exceeds its cap."""
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            s: (
                3 * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_sampled_source_sizes_approximate_capped_targets(spark):
    counts = {
        "B": 3,
        "Z": 900,
        "a": 400,
        "b": 150,
        "c": 300,
        "é": 40,
        "😀": 200,
        None: 250,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(i, "word " * (5 + i % 9), source) for i, source in enumerate(sources)] + [
        (-1, None, "d"),
        (-2, "", "a"),
    ]
    sizes_df = mixing.document_sizes(documents(spark, rows))
    result = mixing.allocate_copies(
        sizes_df, mixing.compute_source_rates(sizes_df, (5, 2, 1))
    ).collect()

    totals = Counter()
    for _, text, source in rows:
        totals[source] += len(split_words(text))
    sorted_sources = [*sorted(source for source in totals if source), None]
    targets = reference_capped_targets(
        totals, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert len(result) == len(rows) and targets["B"] == 3 * totals["B"]
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        rate = target / max(totals[source], 1)
        assert all(
            row.target == pytest.approx(target) and row.source_size == totals[source]
            for row in source_rows
        )
        assert all(abs(row.copies - rate) < 1 for row in source_rows)
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, rel=0.03
        )


def test_mix_resamples_full_rows_independently_of_partitioning(spark):
    rows = [
        (i, "two words", "rare" if i < 40 else "common" if i < 190 else "unwanted")
        for i in range(200)
    ]
    docs_df = documents(spark, rows, clashing=True)
    first, second = (
        mixing.mix_documents(docs_df.repartition(n), {"rare": 1, "common": 1}).collect()
        for n in (1, 5)
    )
    assert Counter(first) == Counter(second)
    assert Counter(row.source for row in first) == pytest.approx(
        {"rare": 100, "common": 100}, abs=3
    )
    assert list(first[0].asDict()) == docs_df.columns
    assert_columns_preserved(first)


def test_budget_above_caps_repeats_edge_case_rows_three_times(spark):
    docs_df = documents(spark, make_edge_case_rows())
    assert Counter(
        mixing.mix_documents(docs_df, {"web": 1, None: 2}, budget=10).collect()
    ) == Counter(docs_df.collect() * 3)


def test_mix_handles_empty_input(spark):
    assert mixing.mix_documents(documents(spark, []), (5, 2, 1)).collect() == []
