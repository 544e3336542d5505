"""Position uncertainties: their spread per night and their changes along each object's history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, percentile_approx

from nightsky.functions.criteria import (
    MAX_UNCERTAINTY_ARCSEC,
    position_uncertainty,
    is_well_located,
)
from nightsky.operators.lookups import filter_by_nights, with_comet_flag
from nightsky.operators.ordered import assign_blocks, with_lag
from nightsky.sources.scratch import materialize

# A revised orbit shows as a drop faster than this many arcsec a day, to below this many arcsec.
MIN_UPDATE_RATE = 0.3
MAX_UPDATED_ARCSEC = 5.0

TRACK_COLUMNS = ("foundid", "objid", "nightid", "obsjd", "ra3sig", "dec3sig")


def uncertainty_filter_stats(
    detections: DataFrame, limit_arcsec: float = MAX_UNCERTAINTY_ARCSEC
) -> DataFrame:
    """How many detections and objects of each night the uncertainty limit keeps and loses."""
    passes = is_well_located(limit_arcsec)
    kinds = {
        "n_passed": passes,
        "n_unknown": passes.isNull(),
        "n_too_uncertain": ~passes,
    }
    per_object = detections.groupBy("nightid", "objid").agg(
        *(count_if(test).alias(n) for n, test in kinds.items())
    )
    return per_object.groupBy("nightid").agg(
        *(F.sum(name).alias(name) for name in kinds),
        expr("count_if(n_passed > 0) AS n_objects_kept"),
        expr("count_if(n_passed = 0) AS n_objects_lost"),
    )


def uncertainty_quantiles(
    detections: DataFrame, objects: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Each night's median, 90th and 99th percentile uncertainty, for comets and for other objects.

    They come from a mergeable sketch whose rank error is at most 1/`accuracy`.
    """
    known = detections.select(
        "nightid", "objid", position_uncertainty().alias("arcsec")
    ).dropna()
    return (
        with_comet_flag(known, objects)
        .groupBy("nightid", "is_comet")
        .agg(
            count("*").alias("n_detections"),
            percentile_approx("arcsec", [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
        .selectExpr(
            "nightid",
            "is_comet",
            "n_detections",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )


def uncertainty_history(detections: DataFrame) -> DataFrame:
    """Each detection with its object's previous one and the `rate` of change, in arcsec a day."""
    order = ["obsjd", "foundid"]
    track = assign_blocks(detections.selectExpr(*TRACK_COLUMNS), ["objid"], order)
    paired = with_lag(track, ["objid"], order, [*order, "ra3sig", "dec3sig"])
    change = "sqrt(pow(ra3sig - last_ra3sig, 2) + pow(dec3sig - last_dec3sig, 2))"
    return paired.withColumn("rate", expr(f"try_divide({change}, obsjd - last_obsjd)"))


def find_abrupt_drops(
    detections: DataFrame,
    min_rate: float = MIN_UPDATE_RATE,
    max_arcsec: float = MAX_UPDATED_ARCSEC,
) -> DataFrame:
    """The detections at which both uncertainties fell quickly to a small value."""
    both_fell = expr("ra3sig < last_ra3sig AND dec3sig < last_dec3sig")
    return uncertainty_history(detections).filter(
        both_fell & (col("rate") > min_rate) & (position_uncertainty() < max_arcsec)
    )


def get_surrounding_history(detections: DataFrame, chosen: DataFrame) -> DataFrame:
    """The part of each object's history that spans its `chosen` detections, plus one time on each side.

    `is_lead_in` marks the rows before the span. The spans are stored, one row per object, so that
    they are broadcast if small enough: the rest of the history is then scanned but never shuffled.
    """
    spans = chosen.groupBy("objid").agg(
        F.min("obsjd").alias("_start"), F.max("obsjd").alias("_stop")
    )
    widened = (
        detections.join(materialize(spans), "objid")
        .groupBy("objid")
        .agg(
            F.min("_start").alias("_start"),
            expr(
                "coalesce(max(obsjd) FILTER (WHERE obsjd < _start), min(_start)) AS _before"
            ),
            expr(
                "coalesce(min(obsjd) FILTER (WHERE obsjd > _stop), max(_stop)) AS _after"
            ),
        )
    )
    nearby = detections.join(materialize(widened), "objid").filter(
        "obsjd BETWEEN _before AND _after"
    )
    return materialize(
        nearby.selectExpr(*TRACK_COLUMNS, "obsjd < _start AS is_lead_in")
    )


def find_ephemeris_updates(
    detections: DataFrame, nightids: Sequence[int] | None = None
) -> DataFrame:
    """Each night's objects with an abrupt drop, and their greatest rate.

    With `nightids`, only those nights are listed, but a previous detection may lie on any night.
    """
    if nightids is not None:
        small = filter_by_nights(detections, nightids).filter(
            position_uncertainty() < MAX_UPDATED_ARCSEC
        )
        detections = get_surrounding_history(detections, small)
    drops = filter_by_nights(find_abrupt_drops(detections), nightids)
    return drops.groupBy("nightid", "objid").agg(F.max("rate").alias("max_rate"))
