"""Global row numbers and running totals, computed without a single-partition window.

Rows are range-partitioned, sorted and materialized, so that a task retry cannot change their numbering.
Only one row of totals per partition is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)

from nightsky.llm.columns import array_literal_sql
from nightsky.sources.scratch import materialize

# monotonically_increasing_id() stores the row number within the partition in this many low bits.
_ROW_BITS = 33
_BYTES_PER_ROW = 2048


def with_global_position(
    df: DataFrame, order_by: Sequence[Column | str], bulky: str | None = None
) -> tuple[DataFrame, int]:
    """Return the DataFrame with a 0-based global `position` column, and its row count.

    If sorting may cluster the large values of a text column, pass its name as `bulky` to balance partitions by bytes.
    """
    sorted_df = _materialize_sorted_partitions(
        (
            df.repartitionByRange(*order_by)
            if bulky is None
            else _range_partition_by_bytes(df, order_by, bulky)
        ),
        order_by,
    )
    (offsets,) = _partition_prefix_sums(sorted_df, count("*"))
    position = expr(f"{array_literal_sql(offsets)}[_range] + _row")
    return (
        sorted_df.withColumn("position", position).drop("_range", "_row"),
        offsets[-1],
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], *value_cols: str
) -> tuple[DataFrame, list[float]]:
    """Add `<column>_before`, the sum over all preceding rows, for each value column. Also return the grand totals."""
    sorted_df = _materialize_sorted_partitions(
        df.repartitionByRange(*order_by), order_by
    )
    prefix_sums = _partition_prefix_sums(sorted_df, *map(F.sum, value_cols))
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    dtypes = dict(df.dtypes)
    running_totals = {
        f"{col_name}_before": expr(
            f"{array_literal_sql(offsets, dtypes[col_name])}[_range]"
        )
        + coalesce(F.sum(col_name).over(preceding_window), lit(0))
        for col_name, offsets in zip(value_cols, prefix_sums)
    }
    return sorted_df.withColumns(running_totals).drop("_range", "_row"), [
        offsets[-1] for offsets in prefix_sums
    ]


def _range_partition_by_bytes(
    df: DataFrame, order_by: Sequence[Column | str], bulky: str
) -> DataFrame:
    """Range-partition the rows, weighting each by the byte size of its `bulky` column.

    Spark balances ranges by row count, so each large value is shuffled with a proportional number of padding rows.
    """
    n_padding_rows = (coalesce(octet_length(bulky), lit(0)) / _BYTES_PER_ROW).cast(
        "int"
    )
    padded_df = df.withColumn("_copy", explode(sequence(lit(0), n_padding_rows)))
    partitioned_df = padded_df.withColumn(
        bulky, when(col("_copy") == 0, col(bulky))
    ).repartitionByRange(*order_by)
    # Referencing the partition id prevents the filter from being pushed down below the shuffle.
    return partitioned_df.filter(
        col("_copy") + spark_partition_id() == spark_partition_id()
    ).drop("_copy")


def _materialize_sorted_partitions(
    partitioned_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    position_cols = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id() % (1 << _ROW_BITS),
    }
    return materialize(
        partitioned_df.sortWithinPartitions(*order_by).withColumns(position_cols),
        compression="zstd",
    )


def _partition_prefix_sums(sorted_df: DataFrame, *aggregates: Column) -> list[list]:
    """Return each aggregate's exclusive prefix sums over the partitions, followed by its grand total."""
    totals = {
        partition_id: values
        for partition_id, *values in sorted_df.groupBy("_range")
        .agg(*aggregates)
        .collect()
    }
    ordered_totals = [
        totals.get(partition_id, [0] * len(aggregates))
        for partition_id in range(max(totals, default=0) + 1)
    ]
    return [list(accumulate(values, initial=0)) for values in zip(*ordered_totals)]
