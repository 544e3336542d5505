"""Per-night counts and rankings. Each job processes all nights at once; filter to get a single night.

Detections are aggregated to one row per night and object before any join or ranking, so map-side
aggregation absorbs the skew from a heavily observed comet or a long night.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    when,
)

from nightsky.functions.criteria import OUTBURST_THRESHOLD, is_well_located
from nightsky.functions.dates import Date
from nightsky.operators.lookups import (
    resolve_night_ids,
    filter_by_nights,
    filter_comets,
    lookup_photometry,
    with_comet_flag,
    with_designation,
    with_photometry,
)
from nightsky.operators.ordered import with_row_number


class MagnitudeBin(NamedTuple):
    column: str
    label: str
    above: int
    up_to: int


# Predicted V magnitude bins used in the report, faintest first.
MAGNITUDE_BINS = (
    MagnitudeBin("n_22_23", "22<V≤23", 22, 23),
    MagnitudeBin("n_20_22", "20<V≤22", 20, 22),
    MagnitudeBin("n_18_20", "18<V≤20", 18, 20),
    MagnitudeBin("n_le_18", "≤18", -99, 18),
)
DEFAULT_TOP_N = 5
FREQUENT_DETECTION_THRESHOLD = 9

_HLL_LG_CONFIG_K = 14


def magnitude_bin_mask() -> Column:
    """Return an aggregate bitmask with one bit set per magnitude bin that contains a well-located detection.

    The mask is 0 if all such detections fall outside the bins, and null if there are none.
    """
    when_clauses = " ".join(
        f"WHEN vmag > {mag_bin.above} AND vmag <= {mag_bin.up_to} THEN {1 << bit}"
        for bit, mag_bin in enumerate(MAGNITUDE_BINS)
    )
    return bit_or(
        when(is_well_located(), expr(f"CASE {when_clauses} ELSE 0 END"))
    ).alias("bins")


def aggregate_comet_detections(detections: DataFrame, objects: DataFrame) -> DataFrame:
    """Aggregate detections to one row per night and comet, as input for the bin counts and both comet rankings."""
    object_stats = detections.groupBy("nightid", "objid").agg(
        count("*").alias("n_detections"),
        avg(when(is_well_located(), col("vmag"))).alias("mean_vmag"),
        magnitude_bin_mask(),
    )
    return filter_comets(object_stats, objects)


def count_comets_by_bin(comet_stats: DataFrame) -> DataFrame:
    """Count each night's well-located comets per bin and in total. A comet can be counted in several bins."""
    bin_counts = [
        expr(f"count_if(getbit(bins, {bit}) = 1) AS {mag_bin.column}")
        for bit, mag_bin in enumerate(MAGNITUDE_BINS)
    ]
    return comet_stats.groupBy("nightid").agg(
        *bin_counts, count("bins").alias("n_total")
    )


def magnitude_coverage(comet_stats: DataFrame, nights: DataFrame) -> DataFrame:
    """Join comet counts to `nights`, filling in zeros for nights without comets."""
    counts = count_comets_by_bin(comet_stats)
    return nights.join(counts, "nightid", "left").fillna(0, counts.columns[1:])


def _top_n_per_night(df: DataFrame, order_by: Column, top_n: int) -> DataFrame:
    """Return the first `top_n` rows of each night. Spark also applies this limit before the shuffle."""
    position = row_number().over(
        Window.partitionBy("nightid").orderBy(order_by, "objid")
    )
    return df.withColumn("position", position).filter(col("position") <= top_n)


def with_nightly_rank(
    df: DataFrame, sort_key: Column, keys: Sequence[str] = ("nightid",)
) -> DataFrame:
    """Add `position`, a 1-based row number per night, ordered by ascending `sort_key` and then `objid`.

    The sort key is bucketed into narrow ranges that are ranked in parallel. Integer values, which
    often tie, sort first in their range and are further bucketed by `objid`.
    """
    block = expr(
        "struct(floor(_key * 64) AS range, _key % 1 != 0 AS is_fraction, if(_key % 1 = 0, objid DIV 16384, 0) AS ids)"
    )
    bucketed = df.withColumn("_key", sort_key).withColumn("block", block)
    ranked = with_row_number(bucketed, keys, ["_key", "objid"], "position")
    return ranked.selectExpr(*df.columns, "int(position) AS position")


def brightest_comets(comet_stats: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each night's `top_n` well-located comets with the lowest mean magnitude, with their `position`."""
    # Round so that equal means tie regardless of floating-point summation order.
    return _top_n_per_night(
        comet_stats.filter("mean_vmag IS NOT NULL"), F.round("mean_vmag", 11), top_n
    )


def best_observed_comets(
    comet_stats: DataFrame,
    top_n: int = DEFAULT_TOP_N,
    threshold: int = FREQUENT_DETECTION_THRESHOLD,
) -> DataFrame:
    """Return each night's `top_n` most detected comets, plus any others with more than `threshold` detections."""
    is_frequent = col("n_detections") > threshold
    top_comets = _top_n_per_night(comet_stats, desc("n_detections"), top_n).drop(
        "position"
    )
    return comet_stats.filter(is_frequent).unionByName(top_comets.filter(~is_frequent))


def outburst_candidates(
    detections: DataFrame, photometry: DataFrame, threshold: float = OUTBURST_THRESHOLD
) -> DataFrame:
    """Return each night's objects, including non-comets, whose stored outburst statistic is at least `threshold`."""
    flagged = with_photometry(detections, photometry.filter(col("ostat") >= threshold))
    return flagged.groupBy("nightid", "objid").agg(
        F.max("ostat").alias("max_ostat"), count("*").alias("n_flagged")
    )


def get_nightly_comet_detections(
    nights: DataFrame,
    objects: DataFrame,
    detections: DataFrame,
    photometry: DataFrame,
    date: Date | None = None,
) -> DataFrame:
    """Return the comet detections for one night (default: the latest). An unknown date returns no rows."""
    comet_detections = filter_comets(
        filter_by_nights(detections, resolve_night_ids(nights, date)), objects
    )
    enriched = with_designation(comet_detections, objects).join(
        nights.select("nightid", "night_date"), "nightid"
    )
    return (
        with_photometry(
            enriched, lookup_photometry(comet_detections, photometry), "left"
        )
        .withColumn("well_located", coalesce(is_well_located(), lit(False)))
        .select(
            "foundid",
            "night_date",
            "objid",
            "desg",
            "obsjd",
            "band",
            "vmag",
            "well_located",
            "mag",
            "ostat",
        )
    )


def rolling_distinct_targets(
    nights: DataFrame, detections: DataFrame, objects: DataFrame, days: int = 30
) -> DataFrame:
    """Count detections and approximate distinct objects and comets over a trailing `days`-day window per night.

    Each night is aggregated once into HyperLogLog sketches (standard error 0.8 percent). The rolling
    windows merge these sketches instead of reading every detection `days` times.
    """
    night_dates = nights.select("nightid", "night_date")
    detection_counts = with_comet_flag(
        detections.groupBy("nightid", "objid").count(), objects
    )
    sketches = detection_counts.groupBy("nightid").agg(
        F.sum("count").alias("count"),
        expr(f"hll_sketch_agg(objid, {_HLL_LG_CONFIG_K}) AS objects"),
        expr(
            f"hll_sketch_agg(if(is_comet, objid, NULL), {_HLL_LG_CONFIG_K}) AS comets"
        ),
    )
    rolling_counts = (
        sketches.join(night_dates, "nightid")
        .withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("night_date", "age").alias("night_date"))
        .agg(
            F.sum("count").alias("n_detections"),
            expr("hll_sketch_estimate(hll_union_agg(objects)) AS n_objects"),
            expr("hll_sketch_estimate(hll_union_agg(comets)) AS n_comets"),
        )
    )
    count_cols = ["n_detections", "n_objects", "n_comets"]
    return (
        night_dates.join(rolling_counts, "night_date", "left")
        .fillna(0, count_cols)
        .select("nightid", "night_date", *count_cols)
    )
