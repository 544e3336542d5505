"""Sky coverage of the telescope: coordinate frames, sky maps and revisit cadence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lag, median

from nightsky.functions import sphere
from nightsky.functions.dates import utc_date
from nightsky.sources.schemas import FRAMES


def with_frame_coordinates(positions: DataFrame) -> DataFrame:
    """Add `<frame>_lon` and `<frame>_lat`, in degrees, for the equatorial, ecliptic and galactic frames."""
    vector_cols = {}
    angle_cols = {"equatorial_lon": col("ra_deg"), "equatorial_lat": col("dec_deg")}
    for frame in ("ecliptic", "galactic"):
        vector_cols |= sphere.rotate_to_frame(frame, "u")
        angle_cols |= {
            f"{frame}_lon": sphere.longitude(frame),
            f"{frame}_lat": sphere.latitude(frame),
        }
    rotated_df = positions.withColumns(sphere.unit_vector("u")).withColumns(vector_cols)
    return rotated_df.withColumns(angle_cols).selectExpr(
        *positions.columns, *angle_cols
    )


def build_sky_maps(
    exposures: DataFrame, detections: DataFrame, cell_deg: int = 5
) -> DataFrame:
    """Count exposures, detections and distinct targets per night, frame and sky cell."""
    position_cols = ["nightid", "ra_deg", "dec_deg"]
    points = detections.select(*position_cols, "objid").unionByName(
        exposures.select(*position_cols), allowMissingColumns=True
    )
    max_lat_cell = -(-180 // cell_deg) - 1
    cell_structs_sql = ", ".join(
        f"struct('{frame}' AS frame, int(floor({frame}_lon / {cell_deg})) AS lon_cell, "
        f"int(least(floor(({frame}_lat + 90) / {cell_deg}), {max_lat_cell})) AS lat_cell)"
        for frame in FRAMES
    )
    cell_key = ["nightid", "frame", "lon_cell", "lat_cell"]
    return (
        with_frame_coordinates(points)
        .selectExpr("nightid", "objid", f"inline(array({cell_structs_sql}))")
        .groupBy(*cell_key, "objid")
        .count()
        .groupBy(*cell_key)
        .agg(
            expr("sum(if(objid IS NULL, count, 0)) AS n_exposures"),
            expr("sum(if(objid IS NULL, 0, count)) AS n_detections"),
            count("objid").alias("n_targets"),
        )
    )


def compute_cadence(exposures: DataFrame) -> DataFrame:
    """Compute observation counts and the days between visits per one-degree cell and band."""
    cell_key = ["ra_cell", "dec_cell", "band"]
    # Pre-aggregate to one row per cell and calendar day to bound the window size for frequently observed cells.
    daily_visits = (
        exposures.selectExpr(
            "*",
            "int(floor(ra_deg)) AS ra_cell",
            "int(least(floor(dec_deg), 89)) AS dec_cell",
        )
        .groupBy(*cell_key, utc_date("obsjd").alias("date"))
        .count()
    )
    previous_date = lag("date").over(Window.partitionBy(*cell_key).orderBy("date"))
    return (
        daily_visits.withColumn("gap", datediff("date", previous_date))
        .groupBy(*cell_key)
        .agg(
            F.sum("count").alias("n_exposures"),
            count("*").alias("n_dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
        )
    )
