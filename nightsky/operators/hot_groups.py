"""Data skew helpers for groups too large for one task: hot key detection, joins and exact medians."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, median, percentile_approx, when

from nightsky.sources.scratch import materialize, materialize_with_aggregate

MAX_MEDIAN_VALUES = 50_000


@dataclass(frozen=True)
class HotGroups:
    """The keys of the oversized groups and the size of the largest group."""

    keys: DataFrame
    largest: int

    def only(self, df: DataFrame) -> DataFrame:
        return df.join(self.keys, self.keys.columns, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        return df.join(self.keys, self.keys.columns, "left_anti")


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], limit: int, size: str = "count(*)"
) -> HotGroups | None:
    """Return the groups whose `size` aggregate exceeds `limit`, or None if there are none."""
    hot_keys = (
        df.groupBy(*keys).agg(expr(size).alias("_size")).filter(col("_size") > limit)
    )
    hot_keys, max_size = materialize_with_aggregate(hot_keys, "max(_size)")
    return None if max_size is None else HotGroups(hot_keys.drop("_size"), max_size)


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per key to `df`, which may be skewed on the join key.

    AQE splits a skewed partition only if both join sides come directly from a shuffle, but an
    aggregate is already partitioned by its key and would not be reshuffled. Passing the keys
    through a generator hides that partitioning from the planner and forces the shuffle.
    """
    value_cols = [column for column in summary.columns if column not in keys]
    return df.join(
        summary.selectExpr(f"inline(array(struct({', '.join(keys)})))", *value_cols),
        list(keys),
        how,
    )


def group_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    limit: int = MAX_MEDIAN_VALUES,
) -> DataFrame:
    """Compute the exact `median` of `value_col` per group, along with `aggregates`. Keys must not be null.

    Spark's exact median holds every distinct value of a group in one task. For groups with more
    than `limit` rows, a quantile sketch first finds a narrow range guaranteed to contain the median.
    Clamping values to that range preserves the median and leaves only O(sqrt n) distinct values.
    `df` is read more than once, so it should be cheap to scan.
    """
    clamped = col(value_col)
    if hot_groups := find_hot_groups(df, keys, limit):
        accuracy = max(math.isqrt(hot_groups.largest), 100)
        margin = 4 / accuracy
        approx_bounds = percentile_approx(
            value_col, [0.5 - margin, 0.5 + margin], accuracy
        )
        # With fewer than `accuracy` values, the margin could be narrower than one rank.
        median_bounds = when(count(value_col) >= accuracy, approx_bounds).alias(
            "_middle"
        )
        df = df.join(
            materialize(hot_groups.only(df).groupBy(*keys).agg(median_bounds)),
            list(keys),
            "left",
        )
        clamped = expr(
            f"if({value_col} IS NULL, NULL, least(greatest({value_col}, _middle[0]), _middle[1]))"
        )
    return df.groupBy(*keys).agg(median(clamped).alias("median"), *aggregates)
