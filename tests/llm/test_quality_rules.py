import random
from collections import Counter

from nightsky.llm.quality_rules import (
    STATISTIC_COLUMNS,
    QualityThresholds,
    apply_rules,
    filter_documents,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_statistics_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(0)
    random_rows = [
        (
            100 + i,
            "".join(rng.choices(["a ", "b ", "ab\n", "#😀\t", "\n", "c\r\n"], k=i)),
        )
        for i in range(120)
    ]
    rows = [*make_edge_case_rows(), *random_rows]
    result = apply_rules(documents(spark, rows, clashing=True)).collect()
    texts = {doc_id: text for doc_id, text, *_ in rows}
    assert len(result) == len(rows)
    for row in result:
        assert [row[name] for name in STATISTIC_COLUMNS] == statistics(
            texts[row.doc_id]
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)
    assert_columns_preserved(result)


def test_removes_boilerplate_lines_only_when_repeated_within_source(spark):
    footers = ["Copyright 2019 Acme", " copyright  2020\tACME\r"]
    rows = [
        (i, f"{generate_text(i)}\n\n{footers[i % 2]}\nend{'x' * i}", None)
        for i in range(6)
    ]
    rows += [
        (10 + i, f"{footers[0]}\n{generate_text(10 + i)}\n{footers[0]}", "other")
        for i in range(4)
    ]
    rows += [
        (20 + i, f"{generate_text(50)}\n{generate_text(20 + i, 5 + 10 * i)}", "forms")
        for i in range(5)
    ]
    rows += [(30 + i, generate_text(60), "mirror") for i in range(9)]
    filtered_df = filter_documents(documents(spark, rows + rows[:1]))
    expected = [(i, f"{generate_text(i)}\n\nend{'x' * i}") for i in (0, *range(6))]
    expected += [
        (doc_id, text) for doc_id, text, source in rows if source in ("other", "mirror")
    ]
    expected += [(23, generate_text(23, 35)), (24, generate_text(24, 45))]
    assert sorted(filtered_df.select("doc_id", "text").collect()) == sorted(expected)
    assert filtered_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_boilerplate_in_large_source_must_exceed_line_share_or_ceiling(spark):
    docs_df = documents(
        spark, [(i, generate_text(i) + "\nshared line" * (i < 10)) for i in range(100)]
    )
    for thresholds, n_removed in (
        (QualityThresholds(line_share=0.1), 0),
        (QualityThresholds(line_share=0.1, line_ceiling=9), 10),
    ):
        assert (
            apply_rules(docs_df, limits=thresholds)
            .filter("n_removed_lines = 1")
            .count()
            == n_removed
        )


def test_filter_handles_empty_input(spark):
    assert filter_documents(documents(spark, [])).collect() == []
