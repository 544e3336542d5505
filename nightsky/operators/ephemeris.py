"""Ephemeris interpolation and the checks built on it.

Positions are linearly interpolated between the unit vectors of consecutive samples, over the
half-open interval between their times. Positions are never extrapolated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    row_number,
    struct,
    when,
)

from nightsky.functions import sphere
from nightsky.functions.dates import (
    UNIX_EPOCH_JD,
    Span,
    midnight_jd,
    period_index,
    utc_day,
)
from nightsky.operators.grid import nearby_objects
from nightsky.operators.ordered import (
    two_sided_asof_join,
    assign_blocks,
    merge_intervals,
    with_lag,
)
from nightsky.sources.schemas import PREDICTED_COLUMNS, SAMPLE_VALUE_COLUMNS
from nightsky.sources.scratch import materialize

NIGHTLY_HOUR_UTC = 6


def deduplicate_samples(ephemerides: DataFrame, span: Span | None = None) -> DataFrame:
    """Deduplicate samples by object and time.

    If `span` is given, keep only the samples inside it and the nearest one on each side.
    """
    start_jd, end_jd = span or (-math.inf, math.inf)
    jd = col("jd")
    dedup_key = (
        when(jd < start_jd, -math.inf)
        .when(jd > end_jd, math.inf)
        .otherwise(jd)
        .alias("slot")
    )
    closeness = when(jd > end_jd, -jd).otherwise(jd).alias("closeness")
    nearest_aggs = [
        expr(f"max_by({name}, closeness) AS {name}")
        for name in ("jd", *SAMPLE_VALUE_COLUMNS)
    ]
    return (
        ephemerides.select("*", dedup_key, closeness)
        .groupBy("objid", "slot")
        .agg(*nearest_aggs)
        .drop("slot")
    )


def build_segments(
    ephemerides: DataFrame,
    values: tuple[str, ...] = PREDICTED_COLUMNS,
    span: Span | None = None,
) -> DataFrame:
    """Return one row per pair of consecutive samples.

    Each row has `jd`, the unit vector `u` and the `values` columns, plus their lagged `last_...` versions.
    """
    position = sphere.unit_vector("u")
    columns = ["jd", *position, *values]
    samples = (
        deduplicate_samples(ephemerides, span)
        .withColumns(position)
        .selectExpr("objid", *columns)
    )
    samples = assign_blocks(samples, ["objid"], ["jd"], source=ephemerides)
    return with_lag(samples, ["objid"], ["jd"], columns).filter("last_jd IS NOT NULL")


def assign_periods(samples: DataFrame) -> DataFrame:
    """Assign each deduplicated sample to its `period` and replicate it to the other periods its segments overlap.

    Each period then contains every sample needed to interpolate within it, regardless of gap length.
    """
    assigned = samples.select(
        "objid", "jd", *SAMPLE_VALUE_COLUMNS, period_index(col("jd")).alias("period")
    )
    sample_struct = struct("jd", *SAMPLE_VALUE_COLUMNS)
    period_window = Window.partitionBy("objid").orderBy("period")
    endpoints_sql = (
        "array(if(period > start, before, NULL), if(period < stop, after, NULL))"
    )
    replicas = (
        assigned.groupBy("objid", "period")
        .agg(F.min(sample_struct).alias("after"), F.max(sample_struct).alias("last"))
        .withColumns(
            {
                "before": lag("last").over(period_window),
                "start": lag("period").over(period_window),
            }
        )
        .withColumnRenamed("period", "stop")
        .selectExpr("*", "explode(sequence(start, stop)) AS period")
        .selectExpr("objid", f"inline(array_compact({endpoints_sql}))", "period")
    )
    return assigned.unionByName(replicas)


def interpolate_position(name: str, time_col: str) -> dict[str, Column]:
    """Interpolate a segment's direction at `time_col`. The vector is unnormalized, with length slightly below 1."""
    return sphere.interpolate_vector(
        name, "last_u", "u", _segment_fraction_sql(time_col)
    )


def interpolate_values(time_col: str) -> dict[str, Column]:
    """Interpolate a segment's predicted values at `time_col`, using the shorter arc for the Sun's position angle."""
    fraction = _segment_fraction_sql(time_col)
    angle_delta = "(pmod(sun_pa_deg - last_sun_pa_deg + 180, 360) - 180)"
    exprs = {
        name: f"last_{name} + {fraction} * ({name} - last_{name})"
        for name in PREDICTED_COLUMNS
    }
    exprs["sun_pa_deg"] = f"pmod(last_sun_pa_deg + {fraction} * {angle_delta}, 360)"
    return {name: expr(sql) for name, sql in exprs.items()}


def _segment_fraction_sql(time_col: str) -> str:
    return f"(({time_col} - last_jd) / (jd - last_jd))"


def _explode_by_night(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per night it spans, with that night's `time` and direction `p`."""
    origin_jd = f"{UNIX_EPOCH_JD + NIGHTLY_HOUR_UTC / 24}D"
    first_day = f"int(ceil(last_jd - {origin_jd}))"
    last_day = f"int(ceil(jd - {origin_jd})) - 1"
    return (
        segments.selectExpr(
            "*",
            f"explode(if({first_day} <= {last_day}, sequence({first_day}, {last_day}), NULL)) AS day",
        )
        .selectExpr(
            "*", f"day + {origin_jd} AS time", "date_from_unix_date(day) AS night_date"
        )
        .withColumns(interpolate_position("p", "time"))
    )


def nightly_positions(ephemerides: DataFrame) -> DataFrame:
    """Return each object's position and predicted values at 06:00 UTC on every date its samples span."""
    columns = {
        "ra_deg": sphere.longitude("p"),
        "dec_deg": sphere.latitude("p"),
        **interpolate_values("time"),
    }
    return (
        _explode_by_night(build_segments(ephemerides))
        .withColumns(columns)
        .selectExpr("objid", "night_date", *columns)
    )


def find_conjunctions(ephemerides: DataFrame, max_arcsec: float = 150.0) -> DataFrame:
    """Find the pairs of objects that are at most `max_arcsec` apart at 06:00 UTC on each date."""
    positions = _explode_by_night(build_segments(ephemerides, values=())).withColumns(
        sphere.normalize_vector("p")
    )
    points = materialize(
        positions.selectExpr(
            "objid", "night_date", *(f"p_{axis} AS {axis}" for axis in sphere.AXES)
        )
    )
    threshold = max_arcsec + 1e-9
    separation = sphere.separation_arcsec("a", "b")
    return (
        nearby_objects(
            points,
            "night_date",
            sphere.AXES,
            math.radians(threshold / 3600),
            separation <= threshold,
        )
        .withColumn("sep_arcsec", separation)
        .selectExpr(
            "night_date", "a_objid AS objid_a", "b_objid AS objid_b", "sep_arcsec"
        )
    )


def find_coverage_gaps(
    objects: DataFrame,
    ephemerides: DataFrame,
    nights: DataFrame,
    days: int = 16,
    max_step: float = 4.0,
) -> DataFrame:
    """Find the intervals in the `days` days after the latest night in which an object has no usable ephemeris.

    The time between consecutive samples counts as covered only if they are at most `max_step` days apart.
    """
    latest_date = nights.agg(F.max("night_date")).first()[0]
    start_jd = midnight_jd(latest_date) + 1 if latest_date else 0.0
    stop_jd = start_jd + days if latest_date else start_jd
    daily_intervals = (
        ephemerides.filter(col("jd").between(start_jd - max_step, stop_jd + max_step))
        .groupBy("objid", utc_day("jd"))
        .agg(F.min("jd").alias("from_jd"), F.max("jd").alias("to_jd"))
    )
    covered_intervals = merge_intervals(
        daily_intervals, ["objid"], "from_jd", "to_jd", max_step
    ).filter(f"from_jd < to_jd AND from_jd < {stop_jd}D AND to_jd > {start_jd}D")
    # A zero-length sentinel interval at the end of the range closes each object's trailing gap.
    sentinels = objects.selectExpr(
        "objid", f"{stop_jd}D AS from_jd", f"{stop_jd}D AS to_jd"
    )
    time_window = Window.partitionBy("objid").orderBy("from_jd")
    return (
        covered_intervals.unionByName(sentinels)
        .withColumn("start_jd", lag("to_jd", default=start_jd).over(time_window))
        .filter("start_jd < from_jd")
        .withColumn("gap_no", row_number().over(time_window))
        .join(objects, "objid")
        .selectExpr("objid", "gap_no", "desg", "start_jd", "from_jd AS stop_jd")
    )


def revision_shifts(
    revised: DataFrame, detections: DataFrame, threshold_arcsec: float = 20.0
) -> DataFrame:
    """Summarize, per object in `revised`, how far the revised samples shift its stored detections, in arcsec."""
    revised_ids = materialize(revised.select("objid").distinct())
    stored = detections.join(revised_ids, "objid").selectExpr(
        "foundid", "objid", "obsjd AS jd", "ra_deg", "dec_deg"
    )
    shifts = (
        two_sided_asof_join(
            stored, revised.select("objid", "jd", "ra_deg", "dec_deg"), ["objid"], "jd"
        )
        .withColumns(
            sphere.unit_vector("old")
            | sphere.unit_vector("a", "before.ra_deg", "before.dec_deg")
            | sphere.unit_vector("b", "after.ra_deg", "after.dec_deg")
        )
        .withColumns(
            sphere.interpolate_vector(
                "new", "a", "b", "((jd - before.jd) / (after.jd - before.jd))"
            )
        )
        .withColumn("shift", sphere.separation_arcsec("old", "new"))
        .groupBy("objid")
        .agg(
            count("*").alias("n_detections"),
            count("shift").alias("n_compared"),
            count_if(col("shift") > threshold_arcsec).alias("n_moved"),
            avg("shift").alias("mean_shift"),
            F.max("shift").alias("max_shift"),
        )
    )
    return revised_ids.join(shifts, "objid", "left").fillna(
        0, ["n_detections", "n_compared", "n_moved"]
    )
