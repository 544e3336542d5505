"""SQL fragments and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The `text` column as valid UTF-8: null becomes an empty string and invalid bytes become U+FFFD.
CLEAN_TEXT_SQL = "make_valid_utf8(coalesce(text, ''))"


def words_sql(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), r'{WORD_PATTERN}', 0)"


def word_count_sql(text: str) -> str:
    return f"bigint(size({words_sql(text)}))"


def let_sql(body: str, **bindings: str) -> str:
    """Return SQL for `body` with each of `bindings` evaluated once. A binding may reference earlier ones.

    With a plain column, the optimizer would inline the expression into a lambda and re-evaluate it per element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan_sql(values: str, combine: str) -> str:
    """Return SQL for a prefix scan of non-negative integers with an associative `combine`, such as "{} + {}".

    Doubling the stride on each pass takes O(n log n) steps, whereas appending to an array would take O(n^2).
    """
    step_sql = combine.format(
        "item", "coalesce(get(partial, place - shiftleft(1, reach)), 0)"
    )
    passes_sql = "sequence(0, int(log2(size(items) + 1)))"
    scan_sql = f"aggregate({passes_sql}, items, (partial, reach) -> transform(partial, (item, place) -> {step_sql}))"
    return let_sql(scan_sql, items=values)


def array_literal_sql(values: Iterable[float], element_type: str = "bigint") -> str:
    """Return SQL for an array literal that remains a single plan node regardless of its length."""
    return (
        f"try_cast(split('{','.join(map(str, values))}', ',') AS array<{element_type}>)"
    )


class PassthroughColumns:
    """Temporarily renames all columns except `used_columns` to avoid name collisions with intermediate columns."""

    def __init__(self, df: DataFrame, *used_columns: str):
        self._names = df.columns
        self._neutral = [
            name if name in used_columns else f"carried_{i}"
            for i, name in enumerate(self._names)
        ]
        self.rows = df.toDF(*self._neutral)

    def restore(self, df: DataFrame, *added_columns: str) -> DataFrame:
        """Restore the original columns of `df` and append `added_columns`, which replace any of the same name."""
        name_pairs = zip(self._neutral, self._names)
        originals = [
            col(temp_name).alias(name)
            for temp_name, name in name_pairs
            if name.lower() not in added_columns
        ]
        return df.select(*originals, *added_columns)
