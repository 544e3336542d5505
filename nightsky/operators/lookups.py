"""Common joins and filters shared by most jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, isnull, lit

from nightsky.functions.criteria import NUMBERED_COMETS, match_comet_rule
from nightsky.functions.dates import Date, as_date
from nightsky.sources.schemas import TABLES
from nightsky.sources.scratch import materialize

# Size of the key bitmap in 64-bit words: 4 MB regardless of archive size.
_BITMAP_WORDS = 1 << 19


def classify_comets(
    objects: DataFrame, numbered_comets: Sequence[str] = NUMBERED_COMETS
) -> DataFrame:
    """Return every object with an `is_comet` flag and the rule that matched, if any."""
    classified = objects.withColumn("matched_by", match_comet_rule(numbered_comets))
    return classified.selectExpr(
        "objid", "desg", "matched_by IS NOT NULL AS is_comet", "matched_by"
    )


def filter_comets(df: DataFrame, objects: DataFrame) -> DataFrame:
    return df.join(objects.filter(match_comet_rule().isNotNull()), "objid", "left_semi")


def with_comet_flag(df: DataFrame, objects: DataFrame) -> DataFrame:
    """Add `is_comet`, which is false for unknown objects."""
    comets = classify_comets(objects).filter("is_comet").select("objid", "is_comet")
    return df.join(comets, "objid", "left").fillna({"is_comet": False})


def with_designation(df: DataFrame, objects: DataFrame) -> DataFrame:
    """Add `desg`, which is null for unknown objects."""
    return df.join(objects.select("objid", "desg"), "objid", "left")


def with_photometry(
    detections: DataFrame, photometry: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each detection to its photometry. `foundid` is unique on both sides, so the join is never skewed."""
    return detections.join(
        photometry.selectExpr(*TABLES["photometry"].types), "foundid", how
    )


def with_photometry_by_night(detections: DataFrame, photometry: DataFrame) -> DataFrame:
    """Add each detection's photometry, if any, matching on night and `foundid`. The output is clustered by night.

    Uses a union and a window because a join would spread each night across partitions and
    require a second shuffle to recluster.
    """
    key_cols = ["nightid", "foundid"]
    value_cols = [name for name in TABLES["photometry"].types if name not in key_cols]
    return (
        detections.withColumn("is_detection", lit(True))
        .unionByName(
            photometry.select(*key_cols, *value_cols), allowMissingColumns=True
        )
        .repartitionByRange(*key_cols)
        .withColumns(
            {
                name: F.max(name).over(Window.partitionBy(*key_cols))
                for name in value_cols
            }
        )
        .filter("is_detection")
        .drop("is_detection")
    )


def lookup_photometry(detections: DataFrame, photometry: DataFrame) -> DataFrame:
    """Return the photometry for a small set of detections.

    The ids are materialized so that Spark can broadcast them and avoid a shuffle.
    """
    return photometry.join(
        materialize(detections.select("foundid")), "foundid", "left_semi"
    )


def prefilter_by_bitmap(
    probe_df: DataFrame, build_df: DataFrame, key_hash: str
) -> DataFrame:
    """Drop most rows of `probe_df` whose `key_hash` is absent from `build_df`, without shuffling `probe_df`.

    `key_hash` is a SQL expression that must be valid for both DataFrames. As with a Bloom filter,
    hash collisions only cause false positives, which find no match in the subsequent join.
    """
    word_index = f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = build_df.groupBy(expr(f"{word_index} AS word")).agg(
        expr(f"bit_or({bit_mask}) AS bits")
    )
    return probe_df.join(
        broadcast(bitmap),
        expr(f"word = {word_index} AND (bits & {bit_mask}) != 0"),
        "left_semi",
    )


def object_ids_by_name(objects: DataFrame) -> DataFrame:
    """Map each `desg` to its `objid`, using the lowest id when objects share a designation."""
    return objects.groupBy("desg").agg(F.min("objid").alias("objid"))


def resolve_night_ids(nights: DataFrame, date: Date | None = None) -> list[int]:
    """Return the id of the night on `date` (default: the latest night) as a list of at most one element.

    Filtering on the literal id enables pruning on every table that is stored by night.
    """
    if date is not None:
        nights = nights.filter(col("night_date") == as_date(date))
    return [night.nightid for night in nights.orderBy(desc("night_date")).take(1)]


def filter_by_nights(df: DataFrame, nightids: Sequence[int | None] | None) -> DataFrame:
    """Filter to the given nights, or return all rows if `nightids` is None. A None element matches a null `nightid`."""
    if nightids is None:
        return df
    predicate = is_in_ids(
        "nightid", [nightid for nightid in nightids if nightid is not None]
    )
    return df.filter(predicate | isnull("nightid") if None in nightids else predicate)


def is_in_ids(column: str, ids: Sequence[int]) -> Column:
    """Build an IN predicate over literal ids, which Spark can push down to the Parquet scan."""
    return expr(f"{column} IN ({', '.join(map(str, ids))})" if ids else "false")


def collect_night_ids(*tables: DataFrame) -> list[int]:
    """Collect the distinct night ids across the tables. The result size is bounded by the number of nights."""
    ids = reduce(DataFrame.union, (df.select("nightid") for df in tables))
    return [night.nightid for night in ids.distinct().collect()]
