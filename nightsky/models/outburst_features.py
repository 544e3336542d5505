"""Features that distinguish a real outburst from a star, a cosmic ray or a bad frame.

A real outburst also appears in the night's other exposures and persists until the next visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    when,
)

from nightsky.functions.criteria import (
    OUTBURST_THRESHOLD,
    has_prediction,
    position_uncertainty,
)
from nightsky.functions.dates import utc_day
from nightsky.operators.lookups import with_comet_flag, with_photometry

FEATURES = {
    "strength": "ln(ostat)",
    "precision": "ln(greatest(mag_err, 0.001D))",
    "excess": "least(greatest(residual, -5), 5) * int(residual IS NOT NULL)",
    "vagueness": "ln(1 + arcsec)",
    "comet": "int(is_comet)",
    "alone": "int(n_scored = 1)",
    "others_flagged": "try_divide(n_flagged - 1, n_scored - 1)",
    "others_level": "try_divide(n_scored * level - asinh(ostat), n_scored - 1)",
    "level_before": "previous_level",
    "level_after": "next_level",
}


def outburst_features(
    detections: DataFrame, photometry: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return one row of `FEATURES` per flagged measurement, with missing values filled with 0."""
    scored = with_photometry(
        detections, photometry.filter("ostat IS NOT NULL")
    ).withColumn("day", utc_day("obsjd"))
    is_flagged = col("ostat") >= OUTBURST_THRESHOLD
    day_window = Window.partitionBy("objid").orderBy("day")
    daily_stats = (
        scored.groupBy("objid", "day")
        .agg(
            count("*").alias("n_scored"),
            count_if(is_flagged).alias("n_flagged"),
            avg(asinh("ostat")).alias("level"),
        )
        .withColumns(
            {
                "previous_level": lag("level").over(day_window),
                "next_level": lead("level").over(day_window),
            }
        )
        .filter("n_flagged > 0")
    )
    return (
        scored.filter(is_flagged)
        .join(with_comet_flag(daily_stats, objects), ["objid", "day"])
        .withColumns(
            {
                "residual": when(has_prediction(), expr("vmag - mag")),
                "arcsec": position_uncertainty(),
            }
        )
        .selectExpr(
            "foundid",
            "objid",
            "obsjd",
            *(
                f"coalesce(double({sql}), 0) AS {name}"
                for name, sql in FEATURES.items()
            ),
        )
    )
