"""Helpers that prevent repeated evaluation of expensive column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct


def with_columns_no_pushdown(
    df: DataFrame, columns: Mapping[str, Column | str]
) -> DataFrame:
    """Add columns, given as expressions or SQL strings, and block predicate pushdown on them.

    With `withColumns`, the optimizer would push a downstream filter down and inline the column's full
    expression at every reference. A single-row generator acts as an optimization barrier.
    """
    fields = [
        (expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]
    return df.select("*", inline(array(struct(*fields))))
