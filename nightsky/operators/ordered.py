"""Order-dependent operations on groups that may be too large for one task.

A window partitioned by object would sort the entire history of the most observed comet in one task.
These operators split such a group into *blocks*, process the blocks in parallel, and then combine
one summary row per block in a per-group step. The results match those of a plain window.

The `block` column may hold any value that is non-decreasing in the sort order. It is null for
unsplit groups, which only go through the plain window. Use `assign_blocks` to add it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    last,
    lit,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from nightsky.operators.hot_groups import find_hot_groups
from nightsky.sources.scratch import materialize

MAX_BLOCK_ROWS = 100_000

# Group sizes are estimated by sampling. A group at the row limit yields about this many sampled rows.
_SAMPLE_SIZE = 200


def assign_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_rows: int = MAX_BLOCK_ROWS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add a `block` column that splits groups of more than about `max_rows` rows into `order_by` ranges.

    Group sizes are estimated from the keys of `df`, or from `source`, an optional upstream
    DataFrame that is cheaper to scan.
    """
    sampled_limit = min(_SAMPLE_SIZE, max_rows)
    sampled_keys = (
        (df if source is None else source)
        .select(*keys)
        .sample(sampled_limit / max_rows, seed=0)
    )
    unsplit_df = df.withColumn("block", lit(None).cast("bigint"))
    hot_groups = find_hot_groups(sampled_keys, keys, sampled_limit)
    if hot_groups is None:
        return unsplit_df
    sorted_df = (
        hot_groups.only(df)
        .repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
    )
    # Materialize because range partition boundaries are resampled on every evaluation.
    split_df = materialize(
        sorted_df.withColumn(
            "block", expr(f"monotonically_increasing_id() DIV {-(-max_rows // 2)}")
        )
    )
    return (
        hot_groups.without(unsplit_df).unionByName(split_df).select(*unsplit_df.columns)
    )


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `last_<column>` with the previous row's value (null for a group's first row) and drop `block`."""
    values = struct(*columns)
    block_ends = _aggregate_by_block(
        df, keys, max_by(values, struct(*order_by)).alias("_end")
    )
    block_ends = block_ends.withColumn(
        "_end", lag("_end").over(Window.partitionBy(*keys).orderBy("block"))
    )
    windowed_df = df.withColumn(
        "_previous",
        lag(values).over(Window.partitionBy(*keys, "block").orderBy(*order_by)),
    )
    lag_exprs = (
        f"coalesce(_previous, _end).{column} AS last_{column}" for column in columns
    )
    return (
        _join_block_values(windowed_df, block_ends, keys)
        .selectExpr(*df.columns, *lag_exprs)
        .drop("block")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group and drop `block`."""
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = _aggregate_by_block(df, keys, count("*").alias("_size")).withColumn(
        "_offset", F.sum("_size").over(preceding_blocks)
    )
    windowed_df = df.withColumn(
        "_number",
        row_number().over(Window.partitionBy(*keys, "block").orderBy(*order_by)),
    )
    row_number_expr = f"coalesce(_offset, 0) + _number AS {output_col}"
    return (
        _join_block_values(windowed_df, offsets, keys)
        .selectExpr(*df.columns, row_number_expr)
        .drop("block")
    )


def two_sided_asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """As-of join each left row to the previous and next right rows with the same keys.

    Adds the structs `before` (the latest right row at or before the left row's time) and `after`
    (the earliest one after it). Each is null if there is no match. Times in `right_df` must be
    unique within a group.
    """
    block_key = [*keys, "block"]
    struct_fields = [
        time_col,
        *(column for column in right_df.columns if column not in (*keys, time_col)),
    ]
    right_df = right_df.select(*keys, time_col, struct(*struct_fields).alias("_mark"))
    # Right rows have a null `_probe`, so they sort before left rows with the same time.
    # The hash only serves as a tiebreaker between those left rows.
    events = left_df.withColumn("_probe", xxhash64("*")).unionByName(
        right_df, allowMissingColumns=True
    )
    events = assign_blocks(events, keys, [time_col, "_probe"], max_rows)

    def previous_non_null(
        column: str, partition_by: Sequence[str], *order_by: Column
    ) -> Column:
        preceding_rows = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(column, ignorenulls=True).over(preceding_rows)

    cross_block_matches = _aggregate_by_block(
        events, keys, F.min("_mark").alias("_first"), F.max("_mark").alias("_last")
    ).select(
        *block_key,
        previous_non_null("_last", keys, asc("block")).alias("_before_block"),
        previous_non_null("_first", keys, desc("block")).alias("_after_block"),
    )
    windowed_df = events.withColumns(
        {
            "_before": previous_non_null(
                "_mark", block_key, asc(time_col), asc("_probe")
            ),
            "_after": previous_non_null(
                "_mark", block_key, desc(time_col), desc("_probe")
            ),
        }
    )
    return _join_block_values(
        windowed_df.filter("_probe IS NOT NULL"), cross_block_matches, keys
    ).selectExpr(
        *left_df.columns,
        "coalesce(_before, _before_block) AS before",
        "coalesce(_after, _after_block) AS after",
    )


def _aggregate_by_block(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    return df.filter("block IS NOT NULL").groupBy(*keys, "block").agg(*aggregates)


def _join_block_values(
    windowed_df: DataFrame, block_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join per-block values with a sort-merge join, reusing the window's partitioning and sort order."""
    return windowed_df.join(block_values.hint("merge"), [*keys, "block"], "left")


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    stop_col: str,
    max_gap: float,
    *aggregates: Column,
) -> DataFrame:
    """Merge intervals within each group that overlap or are at most `max_gap` apart.

    Groups are not split into blocks, so pass pre-aggregated intervals, such as one per day.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, stop_col)
    max_previous_stop = F.max(stop_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_opens", col(start_col) - max_previous_stop > max_gap)
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(stop_col).alias(stop_col),
            *aggregates,
        )
        .drop("_run")
    )
