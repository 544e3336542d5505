"""Entry points that run each streaming job until it has processed all available input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightsky.plans.publish import get_detection_details
from nightsky.queries.inputs import create_full_catalog, create_scratch_catalog
from nightsky.queries.runs import NEW_DETECTION
from nightsky.sources.tables import read_table, stream_table
from nightsky.streaming import detections, pointings
from nightsky.streaming.changes import read_current


def daily_run_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the daily job on the pointing stream and return the new detections with their measurements."""
    catalog = create_full_catalog(spark, input_dir)
    feed = stream_table(spark, input_dir, "pointing_feed")
    pointings.daily_run(
        catalog, feed, lambda: read_table(spark, input_dir, "image_tiles")
    ).awaitTermination()
    new_detections = catalog.read("detections").filter(
        col("found_by") == pointings.DAILY_STREAM
    )
    return get_detection_details(catalog, new_detections).select(*NEW_DETECTION)


def stream_exposure_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest the pointing stream and return exposure counts per night and band, with corrections applied."""
    catalog = create_scratch_catalog(spark, input_dir)
    pointings.ingest_pointings(
        catalog, stream_table(spark, input_dir, "pointing_feed")
    ).awaitTermination()
    return catalog.read_plain("exposure_counts")


def stream_night_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the report's comet counts, updated incrementally from the detection stream."""
    catalog = create_scratch_catalog(spark, input_dir, "objects")
    detections.night_coverage(
        catalog, stream_table(spark, input_dir, "detections")
    ).awaitTermination()
    return catalog.read_plain("comet_counts")


def stream_outburst_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return outburst alerts from the detection and photometry streams, one per object and night."""
    catalog = create_scratch_catalog(spark, input_dir, "objects")
    streams = (
        stream_table(spark, input_dir, name) for name in ("detections", "photometry")
    )
    detections.outburst_alerts(catalog, *streams).awaitTermination()
    return catalog.read_plain("outburst_alerts")


def stream_ephemeris_updates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return abrupt drops in position uncertainty, corrected for late-arriving detections."""
    catalog = create_scratch_catalog(spark, input_dir)
    detections.ephemeris_updates(
        catalog, stream_table(spark, input_dir, "detections")
    ).awaitTermination()
    return catalog.read_plain("update_flags")


def stream_observing_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each object's observing runs (periods of continuous coverage)."""
    catalog = create_scratch_catalog(spark, input_dir)
    detections.observing_runs(
        catalog, stream_table(spark, input_dir, "detections")
    ).awaitTermination()
    return detections.read_runs(catalog)


def stream_target_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the position and time of each object's latest detection."""
    catalog = create_scratch_catalog(spark, input_dir, "objects")
    detections.target_status(
        catalog, stream_table(spark, input_dir, "detections")
    ).awaitTermination()
    return read_current(catalog, "target_status")
