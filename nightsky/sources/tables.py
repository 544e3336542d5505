"""Read input tables, each a Parquet file or folder named `<table>.parquet`, and write tables with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightsky.session import pixel_batches
from nightsky.sources.folder import Folder
from nightsky.sources.schemas import TABLES, Table

# Files with at least this many values (a few hundred KB) are not worth a shuffle to compact.
_VALUES_PER_FILE = 50_000
# Estimated array length: roughly the pixel count of a standard image.
_VALUES_PER_ARRAY = 200


class SchemaError(ValueError):
    """An input table is missing a declared column or has a mismatched column type."""


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name].ddl).parquet(table_path(folder, name))


def read_checked_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like `read_table`, but raise `SchemaError` on a missing or mistyped column instead of reading nulls.

    NaN is converted to null, because Spark orders NaN above every number and it would exceed any threshold.
    """
    expected_types = TABLES[name].types
    actual_types = dict(spark.read.parquet(table_path(folder, name)).dtypes)
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) not in (dtype, dtype.removesuffix("_ntz"))
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")
    return read_table(spark, folder, name).selectExpr(
        *(
            f"nanvl({column}, NULL) AS {column}" if dtype == "double" else column
            for column, dtype in expected_types.items()
        )
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a streaming file source that picks up new files as they arrive."""
    if not Folder(spark, table_path(folder, name)).exists():
        raise FileNotFoundError(table_path(folder, name))
    reader = spark.readStream.schema(TABLES[name].ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only through a glob pattern, hence the braces.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def write_table(
    df: DataFrame, table: Table, path: str, clustered: bool = False
) -> None:
    """Write the table's stored columns to a new Parquet folder, partitioned as the table declares.

    Set `clustered` to skip the shuffle when `df` is already clustered by the partition column.
    """
    df = conform_to_schema(df, table)
    if table.partition:
        # Rebalancing writes a small partition as one file and splits a skewed one across tasks. Sorting
        # by objid lets queries for a single target skip most of a file using its min/max statistics.
        sort_columns = [
            name for name in (table.partition, "objid") if name in df.columns
        ]
        df = (
            df if clustered else df.hint("rebalance", table.partition)
        ).sortWithinPartitions(*sort_columns)
    with pixel_batches(df.sparkSession):
        df.write.parquet(path, partitionBy=table.partition)


def is_clustered(df: DataFrame, table: Table) -> bool:
    """Return whether tasks hold enough data per table partition, on average, to avoid writing small files."""
    if not table.partition:
        return False
    counts_df = (
        df.selectExpr("spark_partition_id() AS task", table.partition)
        .groupBy("task", table.partition)
        .count()
    )
    values_per_row = sum(
        _VALUES_PER_ARRAY if dtype.startswith("array") else 1
        for dtype in table.types.values()
    )
    return (
        counts_df.selectExpr("avg(count)").first()[0] or 0
    ) * values_per_row >= _VALUES_PER_FILE


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast `df` to the table's stored schema and compute derived columns. Only bookkeeping columns are optional."""
    source_columns = {*df.columns, *table.types}
    derived_exprs = {column.split()[0]: sql for column, sql in table.derived.items()}
    base_types = {
        name: dtype
        for name, dtype in table.stored_types.items()
        if name not in derived_exprs
    }
    df = df.selectExpr(
        *(
            f"CAST({name if name in source_columns else 'NULL'} AS {base_types[name]}) AS {name}"
            for name in base_types
        )
    )
    return df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in derived_exprs.items())
    )
