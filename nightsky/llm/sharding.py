"""Shard documents along a Hilbert curve over several metadata columns, using only built-in functions.

Rows that are close on the curve are close in every dimension, so each file covers a narrow range
per column, and its Parquet statistics enable data skipping for filters on any of those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, expr, get, lit, when, xxhash64

from nightsky.llm.columns import PassthroughColumns, array_literal_sql
from nightsky.llm.ordering import with_global_position, with_running_totals
from nightsky.sources.scratch import temporary_tables


@temporary_tables()
def write_shards(
    documents: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 8,
) -> DataFrame:
    """Shard the documents, write them to the new folder `path` as Parquet partitioned by `shard`, and read them back."""
    sharded_df = assign_hilbert_shards(documents, dimensions, n_shards, bits)
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(path)


def assign_hilbert_shards(
    documents: DataFrame, dimensions: Sequence[str], n_shards: int, bits: int = 8
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard` and a zero-based, consecutive `slot` within the shard.

    Each of the `dimensions`, of any orderable type, is quantised into 2^`bits` buckets by its exact
    quantiles, with nulls in the first bucket. Shards are contiguous ranges of the curve whose row
    counts differ by at most one, so a skewed grid cell can span several shards. Within a cell,
    identical texts are grouped and ordered by `doc_id`, and duplicate rows get adjacent slots.
    Existing columns with the three output names are overwritten.
    """
    if n_shards < 1 or not 0 < bits <= 16 or not 0 < bits * len(dimensions) <= 63:
        raise ValueError(
            "need a shard, a dimension, at most 16 bits for each and at most 63 bits in all"
        )
    passthrough = PassthroughColumns(documents, "doc_id", "text")
    aliases = dict(zip(documents.columns, passthrough.rows.columns))
    axis_cols = {
        f"axis_{i}": _quantise_by_rank(passthrough.rows, aliases[name], bits)
        for i, name in enumerate(dimensions)
    }
    indexed_df = with_curve_index(
        passthrough.rows.withColumns(axis_cols), list(axis_cols), bits
    )
    hashed_df = indexed_df.withColumn("group", xxhash64("text"))
    ranked_df, n_rows = with_global_position(
        hashed_df, ["curve_index", "group", "doc_id"], bulky="text"
    )
    ranked_df = ranked_df.selectExpr(
        "*", f"int(position * {n_shards} div {max(n_rows, 1)}) AS shard"
    ).selectExpr(
        "*", f"position - (shard * {n_rows}L + {n_shards - 1}) div {n_shards} AS slot"
    )
    return passthrough.restore(ranked_df, "curve_index", "slot", "shard")


def with_curve_index(rows: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the bigint columns `axes`, each below 2^`bits`, with their Hilbert `curve_index` (Skilling, 2004)."""
    first_axis, *other_axes = axes
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        rows = rows.withColumn(
            first_axis,
            expr(f"{first_axis} ^ if(getbit({first_axis}, {bit}) = 1, {low_mask}, 0)"),
        )
        for axis in other_axes:
            is_set = f"getbit({axis}, {bit}) = 1"
            swap = f"(({first_axis} ^ {axis}) & {low_mask})"
            updates = {
                first_axis: f"{first_axis} ^ if({is_set}, {low_mask}, {swap})",
                axis: f"{axis} ^ if({is_set}, 0, {swap})",
            }
            rows = rows.withColumns({name: expr(sql) for name, sql in updates.items()})
    bit_exprs = [
        f"bigint(getbit({axis}, {bit}))"
        for bit in range(bits)
        for axis in reversed(axes)
    ]
    gray_code = " | ".join(
        f"shiftleft({bit_expr}, {position})"
        for position, bit_expr in enumerate(bit_exprs)
    )
    rows = rows.withColumn("curve_index", expr(gray_code)).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        rows = rows.withColumn(
            "curve_index", expr(f"curve_index ^ shiftright(curve_index, {shift})")
        )
    return rows


@temporary_tables()
def _quantise_by_rank(rows: DataFrame, column: str, bits: int) -> Column:
    """Map each value to the quantile bucket of its mid-rank, by binary search over the buckets' lower bounds."""
    counts_df = rows.groupBy(col(column).alias("value")).count()
    counts_df, (n_rows,) = with_running_totals(counts_df, ["value"], "count")
    bucket = expr(f"(2 * count_before + count) * {1 << bits} div {2 * max(n_rows, 1)}")
    bucket_mins = sorted(
        counts_df.filter("value IS NOT NULL")
        .groupBy(bucket)
        .agg(F.min("value"))
        .collect()
    )
    # Keep the expression row-dependent even when there are no values: the optimizer would inline a constant
    # into every step of the curve computation, creating exponentially many copies.
    lower_bounds = array(*(lit(value) for _, value in bucket_mins)).cast(
        f"array<{dict(rows.dtypes)[column]}>"
    )

    def search_step(index: Column, step: Column) -> Column:
        return when(
            get(lower_bounds, index + step - 1) <= col(column), index + step
        ).otherwise(index)

    index = aggregate(
        lit([1 << bit for bit in range(bits, -1, -1)]), lit(0), search_step
    )
    return expr(array_literal_sql([0, *(bucket_id for bucket_id, _ in bucket_mins)]))[
        index
    ]
