"""Queries for light curves, outbursts and photometric calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nightsky.operators import lightcurves, outbursts, periods, photometry
from nightsky.plans import measure, publish
from nightsky.plans.scope import Scope
from nightsky.queries.inputs import create_scratch_catalog, tables
from nightsky.sources.lightcurve_csv import read_lightcurves

_MEASUREMENT_TABLES = ("detections", "photometry")


def outburst_score(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore every measurement against its object's previous two weeks and return the stored scores."""
    catalog = create_scratch_catalog(spark, folder, *_MEASUREMENT_TABLES)
    measure.score(catalog, force=True)
    return (
        catalog.read("photometry")
        .filter("scored_by IS NOT NULL")
        .select("foundid", "n_history", "baseline", "ostat")
    )


def outburst_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge consecutive flagged nights into outburst episodes with a start, end and peak."""
    return outbursts.episodes(
        outbursts.daily_scores(*tables(spark, folder, *_MEASUREMENT_TABLES))
    )


def outburst_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each outburst alert was confirmed by the next observation."""
    return outbursts.followups(
        outbursts.daily_scores(*tables(spark, folder, *_MEASUREMENT_TABLES))
    )


def lightcurve_export(
    spark: SparkSession, folder: str, targets: Sequence[str] | None = None
) -> DataFrame:
    """Export each target's photometry to CSV in time order and read the files back."""
    catalog = create_scratch_catalog(spark, folder, "objects", *_MEASUREMENT_TABLES)
    path = (catalog.folder / "lightcurves").path
    publish.export_lightcurves(catalog, path, Scope.of(catalog, targets))
    return read_lightcurves(spark, path)


def target_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each object's full observation history."""
    return lightcurves.target_summaries(
        *tables(spark, folder, "objects", *_MEASUREMENT_TABLES)
    )


def nightly_lightcurve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one weighted magnitude per object, night and band."""
    return lightcurves.nightly_points(*tables(spark, folder, *_MEASUREMENT_TABLES))


def target_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each object's g-r colour."""
    return lightcurves.colors(*tables(spark, folder, *_MEASUREMENT_TABLES))


def perihelion_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each comet's distance-corrected brightness before and after perihelion."""
    return lightcurves.perihelion_activity(
        *tables(spark, folder, "objects", *_MEASUREMENT_TABLES)
    )


def recovery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of predicted objects that were measured, by band and predicted magnitude."""
    return lightcurves.recovery_completeness(
        *tables(spark, folder, *_MEASUREMENT_TABLES)
    )


def prediction_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Find objects that have recently become brighter or fainter than predicted."""
    return lightcurves.prediction_residuals(
        *tables(spark, folder, *_MEASUREMENT_TABLES, "nights")
    )


def brightness_law_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each comet's absolute magnitude and activity index."""
    return lightcurves.fit_brightness_laws(
        *tables(spark, folder, "objects", *_MEASUREMENT_TABLES)
    )


def quiescent_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each object's quiescent brightness trend, rejecting outbursts and contaminated points."""
    return lightcurves.fit_quiescent_trends(
        *tables(spark, folder, *_MEASUREMENT_TABLES)
    )


def zeropoint_selfcal(spark: SparkSession, folder: str) -> DataFrame:
    """Self-calibrate each exposure's zero point using the objects it shares with other exposures."""
    return photometry.calibrated_zeropoints(
        *tables(spark, folder, *_MEASUREMENT_TABLES, "exposures")
    )


def rotation_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each object's rotation period, so that periodic brightening is not mistaken for an outburst."""
    return periods.estimate_rotation_periods(
        *tables(spark, folder, *_MEASUREMENT_TABLES)
    )
