"""Upsert incoming exposures into the stored table and derive the night calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, isnull, when

from nightsky.functions.dates import utc_date
from nightsky.sources.schemas import POINTING_VALUE_COLUMNS
from nightsky.sources.scratch import materialize


def merge_pointings(exposures: DataFrame, pointings: DataFrame, job: str) -> DataFrame:
    """Return the row to upsert into the catalog's `exposures` for each incoming pointing.

    Stored rows track their source message, so a late-arriving older message never overwrites a
    newer one. `outcome` reports whether the values were inserted, updated or kept. `needs_write`
    is also true when only metadata changed. `old_obsjd` and `old_nightid` locate the stored row.
    """
    values_sql = ", ".join(POINTING_VALUE_COLUMNS)
    version_sql = f"struct(received_at, msgid, struct({values_sql}) AS values)"
    existing = exposures.join(pointings, "expid", "left_semi").selectExpr(
        "expid",
        f"{version_sql} AS old",
        "nightid AS old_nightid",
        "is_corrected AS was_corrected",
        "added_by",
    )
    return (
        pointings.selectExpr("expid", f"{version_sql} AS new", "is_corrected")
        .join(existing, "expid", "left")
        .withColumns(
            {
                "best": greatest("new", "old"),
                "is_corrected": expr(
                    "(is_corrected OR was_corrected OR old.msgid != new.msgid) IS TRUE"
                ),
                "added_by": when(isnull("old"), job).otherwise(col("added_by")),
            }
        )
        .selectExpr(
            "expid",
            "best.values.*",
            "best.received_at",
            "best.msgid",
            "is_corrected",
            "added_by",
            "old.values.obsjd AS old_obsjd",
            "old_nightid",
            """CASE WHEN old IS NULL THEN 'inserted' WHEN best.values <=> old.values THEN 'kept'
                    ELSE 'updated' END AS outcome""",
            "NOT (best <=> old AND is_corrected <=> was_corrected) AS needs_write",
        )
    )


def build_night_calendar(exposures: DataFrame, nights: DataFrame) -> DataFrame:
    """Return one row per date from the earliest to the latest in the catalog's `exposures` and `nights`.

    `is_new` flags dates that the observatory has not logged. `nightid` is null until one is assigned.
    """
    exposure_stats = exposures.groupBy(utc_date("obsjd").alias("night_date")).agg(
        count("*").alias("n_exposures"),
        F.min("obsjd").alias("first_obsjd"),
        F.max("obsjd").alias("last_obsjd"),
    )
    existing_nights = nights.selectExpr(
        "night_date", "nightid", "if(is_counted, NULL, exposures) AS logged"
    )
    known_nights = materialize(
        exposure_stats.join(existing_nights, "night_date", "full")
    )
    date_spine = known_nights.selectExpr(
        "explode(sequence(min(night_date), max(night_date))) AS night_date"
    )
    return date_spine.join(known_nights, "night_date", "left").selectExpr(
        "night_date",
        "nightid",
        "logged IS NULL AS is_new",
        "coalesce(n_exposures, 0) AS n_exposures",
        "logged",
        "first_obsjd",
        "last_obsjd",
    )


def exposure_counts(exposures: DataFrame) -> DataFrame:
    """Count a catalog's total, uncalibrated and corrected exposures per night and band."""
    return exposures.groupBy(
        "nightid", utc_date("obsjd").alias("night_date"), "band"
    ).agg(
        count("*").alias("n_exposures"),
        expr("count_if(zeropoint IS NULL) AS n_uncalibrated"),
        count_if("is_corrected").alias("n_corrected"),
        F.min("obsjd").alias("first_obsjd"),
        F.max("obsjd").alias("last_obsjd"),
    )
