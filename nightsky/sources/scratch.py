"""Intermediate tables, stored in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from nightsky.session import is_local, pixel_batches
from nightsky.sources.folder import Folder, OwnedFolder

_temporary_tables: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "temporary_tables", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create a folder under `spark.checkpoint.dir` that is deleted on process exit at the latest.

    That setting is required unless Spark runs in local mode.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_app_folder(spark, root or f"file://{tempfile.gettempdir()}").new_folder(
        f"{prefix}-"
    )


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, using the `spark` session if given.

    Besides truncating lineage, this gives the optimizer accurate size statistics, so later joins
    broadcast the table only if it is small, and enables column pruning for every reader.
    """
    return _write_and_reload(
        rows, spark or rows.sparkSession, _temporary_tables.get(), compression
    )


def materialize_in_pixel_batches(rows: DataFrame) -> DataFrame:
    """Materialize the output of Python image processing under the `pixel_batches` settings."""
    with pixel_batches(rows.sparkSession):
        return materialize(rows)


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df` and delete any intermediate tables it materialized."""
    outer_scope = _temporary_tables.get()
    with temporary_tables():
        df = build_df()
        return _write_and_reload(df, df.sparkSession, outer_scope)


def materialize_with_aggregate(rows: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Materialize `rows` and return the result along with the value of one small SQL aggregate over it."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.selectExpr(agg_expr).first()[0]


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables materialized inside the block or decorated function."""
    temp_folders: list[OwnedFolder] = []
    token = _temporary_tables.set(temp_folders)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for folder in temp_folders:
            folder.discard()


def _write_and_reload(
    rows: DataFrame,
    spark: SparkSession,
    temp_folders: list[OwnedFolder] | None,
    compression: str | None = None,
) -> DataFrame:
    folder = create_scratch_folder(spark, "table")
    if temp_folders is not None:
        temp_folders.append(folder)
    rows.write.parquet(folder.path, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder.path)


@cache
def _get_app_folder(spark: SparkSession, root: str) -> OwnedFolder:
    folder = Folder(spark, root).new_folder("nightsky-")

    @atexit.register
    def delete_app_folder() -> None:
        # The JVM may already have shut down.
        with suppress(Py4JError, OSError):
            folder.discard()

    return folder
