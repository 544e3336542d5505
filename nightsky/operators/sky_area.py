"""Compute the area of the union of each night's footprints with a scanline algorithm.

The sky is projected from its centre onto the six faces of a cube, where every footprint is a convex
polygon regardless of its position. Evenly spaced scanlines cross each face, a footprint intersects
a scanline in one interval, and the merged intervals sum to the area. This avoids comparing
footprints pairwise. Repeated fields are deduplicated before the intervals are computed.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, greatest, min_by

from nightsky.functions import sphere
from nightsky.functions.columns import with_columns_no_pushdown
from nightsky.sources.scratch import materialize

# This many scanlines keep a shape's area error within 4 percent, even when it is aligned with them.
SCANLINES_PER_SIDE = 25
# Footprints whose sizes and positions match within this fraction of a side are treated as duplicates.
SAME_FIELD_TOLERANCE = 0.002
# Footprints whose combined worst-case area error is within this limit do not affect the scanline spacing.
NEGLIGIBLE_SQ_DEG = 0.003


def compute_nightly_sky_area(exposures: DataFrame) -> DataFrame:
    """Compute the summed area and the union area of each night's exposures, in square degrees."""
    totals = exposures.groupBy("nightid").agg(
        count("*").alias("n_exposures"),
        expr("sum(4 * half_deg * half_deg) AS summed_area"),
    )
    footprints = materialize(_deduplicate_footprints(exposures.filter("half_deg > 0")))
    # Safe to broadcast: only one row per night.
    footprints_with_spacing = footprints.join(
        broadcast(_compute_scanline_spacing(footprints)), "nightid"
    )
    covered_areas = _sum_covered_area(
        _compute_scanline_intervals(
            _explode_scanlines(_project_to_cube_faces(footprints_with_spacing))
        )
    )
    return totals.join(covered_areas, "nightid", "left").fillna(0, ["covered_area"])


def _deduplicate_footprints(exposures: DataFrame) -> DataFrame:
    """Deduplicate each night's near-identical footprints to bound the number of intervals per scanline."""
    bin_size_sql = f"({2 * SAME_FIELD_TOLERANCE} * pow(2, floor(log2(half_deg))))"
    dedup_keys = [
        f"floor(ln(half_deg) / {SAME_FIELD_TOLERANCE})",
        f"floor(dec_deg / {bin_size_sql})",
        # At a pole, right ascension no longer shifts a footprint but still rotates it.
        f"floor(ra_deg * (cos(radians(int(dec_deg))) + radians(ceil(half_deg))) / {bin_size_sql})",
    ]
    geometry_cols = ("ra_deg", "dec_deg", "half_deg")
    first_values = (min_by(name, "expid").alias(name) for name in geometry_cols)
    return (
        exposures.groupBy("nightid", *map(expr, dedup_keys))
        .agg(*first_values)
        .select("nightid", *geometry_cols)
    )


def _compute_scanline_spacing(footprints: DataFrame) -> DataFrame:
    """Compute each night's widest scanline spacing (`pitch`, in radians) that resolves all non-negligible footprints."""
    size_bins = footprints.groupBy("nightid", expr("floor(log2(half_deg))")).agg(
        expr(f"2 * atan(radians(min(half_deg))) / {SCANLINES_PER_SIDE} AS pitch"),
        expr("sum(2 * sqrt(2) * half_deg) AS diagonals"),
    )
    smaller_bins = (
        Window.partitionBy("nightid")
        .orderBy("pitch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        size_bins.withColumn("unresolved", F.sum("diagonals").over(smaller_bins))
        .filter(f"coalesce(unresolved, 0) * degrees(pitch) <= {NEGLIGIBLE_SQ_DEG}")
        .groupBy("nightid")
        .agg(expr("ceil(pi() / 4 / max(pitch)) AS lines_to_edge"))
        .selectExpr("*", "pi() / 4 / lines_to_edge AS pitch")
    )


def _project_to_cube_faces(footprints: DataFrame) -> DataFrame:
    """Explode each footprint into one row per cube face that it may overlap.

    Its centre `c` and its east and north axes `e` and `n` are transformed so that the face is at z = 1.
    """
    face_exprs = [
        ", ".join(
            [f"{face} AS face"]
            + [
                f"{vector}_{u} AS {vector}_x, {vector}_{v} AS {vector}_y, {sign}{vector}_{w} AS {vector}_z"
                for vector in "cen"
            ]
        )
        for face, ((u, v, w), sign) in enumerate(
            itertools.product(("xyz", "yzx", "xzy"), "+-")
        )
    ]
    return (
        footprints.withColumns(sphere.unit_vector("c") | sphere.tangent_axes("e", "n"))
        .selectExpr(
            "nightid",
            "pitch",
            "lines_to_edge",
            "radians(half_deg) AS half",
            f"inline(array({', '.join(f'struct({face_expr})' for face_expr in face_exprs)}))",
        )
        .filter("c_z >= greatest(abs(c_x), abs(c_y)) - 2 * half")
    )


def _explode_scanlines(projected_footprints: DataFrame) -> DataFrame:
    """Explode each footprint into one row per scanline y = `height` that crosses its circumscribed circle."""
    # Scanlines are evenly spaced in tilt angle about the x axis.
    tilt = "atan2(c_y, c_z)"
    sin_half_angle = "try_divide(sqrt(2) * half, hypot(c_y, c_z))"
    half_angle = f"if({sin_half_angle} < 0.7, asin({sin_half_angle}), 2 * pi())"
    first_line = f"greatest(floor(({tilt} - {half_angle}) / pitch), -lines_to_edge)"
    last_line = f"least(floor(({tilt} + {half_angle}) / pitch), lines_to_edge - 1)"
    scanlines = projected_footprints.selectExpr(
        "*",
        f"explode(if({first_line} <= {last_line}, sequence({first_line}, {last_line}), NULL)) AS line",
    )
    return scanlines.selectExpr("*", "tan((line + 0.5D) * pitch) AS height")


def _compute_scanline_intervals(scanlines: DataFrame) -> DataFrame:
    """Compute the x interval from `low` to `high` that each footprint covers on its scanline, clipped to the face."""
    lower_bounds, upper_bounds = ["-1"], ["1"]
    for axis, sign in itertools.product("en", "+-"):
        # Each footprint edge imposes the half-plane constraint slope * x + offset >= 0 on the point (x, height, 1).
        slope = f"(half * c_x {sign} {axis}_x)"
        offset = f"((half * c_y {sign} {axis}_y) * height + half * c_z {sign} {axis}_z)"
        lower_bounds.append(
            f"CASE WHEN {slope} > 0 THEN -{offset} / {slope} WHEN {slope} = 0 AND {offset} < 0 THEN 1 END"
        )
        upper_bounds.append(f"CASE WHEN {slope} < 0 THEN -{offset} / {slope} END")
    bounds = {
        "low": f"greatest({', '.join(lower_bounds)})",
        "high": f"least({', '.join(upper_bounds)})",
    }
    return with_columns_no_pushdown(scanlines, bounds).filter("low < high")


def _sum_covered_area(intervals: DataFrame) -> DataFrame:
    preceding_intervals = (
        Window.partitionBy("line", "nightid")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Each scanline represents a wedge of `pitch` radians about the x axis, whose area is linear in the unit vector's x.
    unit_x_sql = "{0} / sqrt({0} * {0} + height * height + 1)".format
    return (
        intervals.withColumn("line", expr("6 * line + face"))
        .withColumn("start", greatest("low", F.max("high").over(preceding_intervals)))
        .filter("start < high")
        .groupBy("nightid")
        .agg(
            expr(
                f"degrees(degrees(sum(pitch * ({unit_x_sql('high')} - {unit_x_sql('start')})))) AS covered_area"
            )
        )
    )
