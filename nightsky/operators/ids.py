"""Surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64


def with_new_ids(
    df: DataFrame,
    id_col: str,
    key_cols: Sequence[str],
    max_existing_id: int,
    lanes: int = 4096,
) -> DataFrame:
    """Assign each row, uniquely identified by `key_cols`, an id greater than `max_existing_id`.

    Rows are hashed into `lanes` buckets that are numbered independently and then interleaved, which
    avoids a single-partition window. The ids are deterministic, so a retried task produces the same ones.
    """
    bucket = pmod(xxhash64(*key_cols), lit(lanes))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*key_cols))
        .cast("bigint")
    )
    return df.withColumn(
        id_col, (row_number - 1) * lanes + bucket + (max_existing_id + 1)
    )
