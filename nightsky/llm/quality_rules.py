"""Rule-based quality filtering: text statistics, and removal of boilerplate lines repeated across a host's documents.

Uses only built-in functions. Lines are counted by hash, so the text is shuffled only if the cleaned text is selected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    least,
    lit,
    struct,
    xxhash64,
)

from nightsky.functions.columns import with_columns_no_pushdown
from nightsky.llm.columns import (
    WORD_PATTERN,
    PassthroughColumns,
    let_sql,
    word_count_sql,
    words_sql,
)
from nightsky.sources.scratch import materialize, materialize_result

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
VERDICT_COLUMNS = ("base_failed", "kept", "n_removed_lines", "n_removed_words")

_LINES_SQL = r"split(coalesce(text, ''), '\n')"
_ROW_KEY = ["row_hash", "text_hash"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is removed if its document frequency within a host exceeds `line_floor` and also exceeds either
    `line_share` of the host's documents or `line_ceiling`. A document fails the base rules if it has fewer
    than `min_words` words or more than `max_repeat_percent` of them are repeated. It is also rejected if
    boilerplate removal leaves fewer than `min_left_words` words or less than `min_left_percent` of them.
    """

    line_floor: int = 4
    line_share: float = 0.01
    line_ceiling: int = 1000
    min_words: int = 50
    max_repeat_percent: int = 50
    min_left_words: int = 20
    min_left_percent: int = 30


def filter_documents(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `apply_rules`, with cleaned text and no additional columns."""
    passthrough = PassthroughColumns(documents, "doc_id", "text", host_col)
    return passthrough.restore(
        apply_rules(passthrough.rows, host_col, limits).filter("kept")
    )


def apply_rules(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate from `text`, and add `STATISTIC_COLUMNS` (for the original text) and `VERDICT_COLUMNS`.

    No rows are dropped. Lines are compared after lowercasing, normalizing numbers and collapsing whitespace.
    Identical texts count as one document, so a heavily duplicated page is left for deduplication, and duplicate
    rows get the same result. Null hosts form their own group. A null text has no words, stays null and fails.
    Other columns pass through, unless an output column of the same name overwrites them.
    """
    passthrough = PassthroughColumns(documents, "doc_id", "text", host_col)
    keyed_df = passthrough.rows.withColumns(
        {"row_hash": xxhash64("doc_id", host_col), "text_hash": xxhash64("text")}
    )
    removed_lines_df = materialize_result(
        lambda: _find_boilerplate_lines(keyed_df, host_col, limits)
    )
    n_remaining = "(n_words - n_removed_words)"
    too_few_remaining = f"{n_remaining} < {limits.min_left_words} OR 100 * {n_remaining} < {limits.min_left_percent} * n_words"
    cleaned_text = r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed.line), i -> lines[i]), '\n')"
    evaluated_df = (
        _with_statistics(keyed_df)
        .join(removed_lines_df, _ROW_KEY, "left")
        .selectExpr(
            "*",
            "bigint(coalesce(array_size(removed), 0)) AS n_removed_lines",
            "coalesce(aggregate(removed.n_words, 0L, (total, n) -> total + n), 0) AS n_removed_words",
            f"n_words < {limits.min_words} OR 100 * n_repeat_words > {limits.max_repeat_percent} * n_words "
            "AS base_failed",
        )
        .selectExpr(
            "*",
            f"NOT base_failed AND NOT (n_removed_words > 0 AND ({too_few_remaining})) AS kept",
        )
        .withColumn(
            "text",
            F.expr(
                f"if(removed IS NULL, text, {let_sql(cleaned_text, lines=_LINES_SQL)})"
            ),
        )
    )
    return passthrough.restore(evaluated_df, *STATISTIC_COLUMNS, *VERDICT_COLUMNS)


def _find_boilerplate_lines(
    df: DataFrame, host_col: str, limits: QualityThresholds
) -> DataFrame:
    """Return one row per document with boilerplate, listing each such line's index and word count in `removed`."""
    normalized_line = (
        r"trim(regexp_replace(lower(content), r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' '))"
    )
    lines_df = materialize(
        df.select(
            *_ROW_KEY,
            xxhash64(host_col).alias("host_hash"),
            F.expr(f"posexplode({_LINES_SQL}) AS (line, content)"),
        )
        .filter(col("content").rlike(WORD_PATTERN))
        .selectExpr(
            "* EXCEPT (content)",
            f"xxhash64(regexp_replace({normalized_line}, '[0-9]+', '0')) AS line_hash",
            f"{word_count_sql('content')} AS n_words",
        )
    )
    # A distinct count first groups by the counted column as well, which mitigates skew from a hot host or line.
    n_documents = count_distinct("text_hash")
    host_sizes_df = materialize(
        lines_df.groupBy("host_hash").agg(n_documents.alias("host_size"))
    )
    repeated_df = (
        lines_df.groupBy("host_hash", "line_hash")
        .agg(n_documents.alias("n"))
        .filter(col("n") > limits.line_floor)
    )
    max_doc_freq = least(limits.line_share * col("host_size"), lit(limits.line_ceiling))
    boilerplate_df = materialize(
        repeated_df.join(host_sizes_df, "host_hash")
        .filter(col("n") > max_doc_freq)
        .drop("n", "host_size")
    )
    return (
        lines_df.join(boilerplate_df, ["host_hash", "line_hash"], "left_semi")
        .groupBy(*_ROW_KEY)
        .agg(collect_set(struct("line", "n_words")).alias("removed"))
    )


def _with_statistics(df: DataFrame) -> DataFrame:
    lines_with_words = f"filter({_LINES_SQL}, line -> line RLIKE r'{WORD_PATTERN}')"
    statistics = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(coalesce(text, ''), '[#*$%&|<>]')",
        "n_dup_lines": let_sql(
            "size(lines) - size(array_distinct(lines))", lines=lines_with_words
        ),
        "n_repeat_words": f"if(size(words) < 4, 0, {_repeated_word_count_sql()})",
    }
    df = with_columns_no_pushdown(df, {"words": words_sql("text")})
    return with_columns_no_pushdown(
        df, {name: f"bigint({expr})" for name, expr in statistics.items()}
    ).drop("words")


def _repeated_word_count_sql() -> str:
    """Return SQL for the number of `words` covered by a trigram that occurs more than once.

    Each trigram is packed into a long, with its hash in the high bits and its position in the low bits, so
    a cheap numeric sort makes duplicates adjacent. Only trigrams that share a hash are then compared as text.
    """

    def filter_duplicates_sql(sorted_items: str, key_template: str) -> str:
        key, prev_key, next_key = (
            key_template.format(item)
            for item in (
                "item",
                f"get({sorted_items}, i - 1)",
                f"get({sorted_items}, i + 1)",
            )
        )
        return f"filter({sorted_items}, (item, i) -> {key} = {prev_key} OR {key} = {next_key})"

    packed_key = "shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), 32) | i"
    trigram = (
        "named_struct('content', concat_ws(' ', slice(words, i + 1, 3)), 'start', i)"
    )
    return let_sql(
        "size(array_distinct(flatten(transform(repeats, w -> array(w.start, w.start + 1, w.start + 2)))))",
        codes=f"sort_array(transform(sequence(0, size(words) - 3), i -> {packed_key}))",
        starts=f"transform({filter_duplicates_sql('codes', 'shiftright({}, 32)')}, code -> int(code & {2**32 - 1}))",
        windows=f"sort_array(transform(starts, i -> {trigram}))",
        repeats=filter_duplicates_sql("windows", "{}.content"),
    )
