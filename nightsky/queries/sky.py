"""Queries for object positions and telescope sky coverage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nightsky.functions.dates import Date
from nightsky.operators import companions, ephemeris, search, sky, sky_area
from nightsky.operators.hot_groups import join_summary
from nightsky.operators.lookups import object_ids_by_name
from nightsky.plans import detect, publish
from nightsky.plans.scope import Scope
from nightsky.queries.inputs import EPHEMERIS_DATES, create_scratch_catalog, tables
from nightsky.sources.ephemeris_feed import (
    get_latest_samples,
    parse_replies,
    select_replies,
)
from nightsky.sources.schemas import FRAMES, PREDICTED_COLUMNS
from nightsky.sources.scratch import materialize


def ephemeris_interpolate(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate each object's position, brightness and uncertainty for every night between its samples."""
    return ephemeris.nightly_positions(*tables(spark, folder, "ephemerides"))


def footprint_search(
    spark: SparkSession,
    folder: str,
    targets: Sequence[str] | None = None,
    date: Date | None = None,
) -> DataFrame:
    """Find the exposures that cover each object and store the matches as detections in a scratch catalog."""
    catalog = create_scratch_catalog(
        spark, folder, "objects", "nights", "ephemerides", "exposures"
    )
    detect.search(catalog, Scope.of(catalog, targets, date))
    position_cols = ("ra_deg", "dec_deg", "x", "y")
    return catalog.read("detections").select(
        "objid",
        "expid",
        "nightid",
        "band",
        "zeropoint",
        *position_cols,
        *PREDICTED_COLUMNS,
    )


def uncertainty_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exposures that miss an object's predicted position but overlap its error box."""
    return search.near_misses(*tables(spark, folder, "ephemerides", "exposures"))


def ephemeris_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each object's ephemeris coverage that would cause searches to miss it in the next 16 days."""
    return ephemeris.find_coverage_gaps(
        *tables(spark, folder, "objects", "ephemerides", "nights")
    )


def ephemeris_revision_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how far the feed's revised ephemerides shift each known target's stored detections."""
    feed, objects, detections = tables(
        spark, folder, "ephemeris_feed", "objects", "detections"
    )
    samples = get_latest_samples(parse_replies(select_replies(feed), *EPHEMERIS_DATES))
    revised_samples = join_summary(samples, object_ids_by_name(objects), ["desg"])
    return ephemeris.revision_shifts(materialize(revised_samples), detections)


def predicted_conjunctions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nights on which two objects are close enough to appear in the same cutout."""
    return ephemeris.find_conjunctions(*tables(spark, folder, "ephemerides"))


def companion_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of objects that are repeatedly detected close together."""
    return companions.companion_groups(*tables(spark, folder, "detections"))


def frame_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each detection's position to ecliptic and galactic coordinates."""
    return sky.with_frame_coordinates(*tables(spark, folder, "detections")).selectExpr(
        "foundid",
        "ecliptic_lon AS ecl_lon",
        "ecliptic_lat AS ecl_lat",
        "galactic_lon AS gal_lon",
        "galactic_lat AS gal_lat",
    )


def sky_coverage(
    spark: SparkSession, folder: str, date: Date | None = None
) -> DataFrame:
    """Publish and return the pointing and target counts per night and sky cell in three coordinate frames."""
    catalog = create_scratch_catalog(spark, folder, "nights", "exposures", "detections")
    publish.publish_sky_maps(catalog, Scope.of(catalog, date=date).nights)
    sky_maps = (
        catalog.site.read(f"sky_{frame}").withColumn("frame", lit(frame))
        for frame in FRAMES
    )
    return reduce(DataFrame.unionByName, sky_maps).select(
        "nightid",
        "frame",
        "lon_cell",
        "lat_cell",
        "n_exposures",
        "n_detections",
        "n_targets",
    )


def sky_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the telescope's revisit cadence per sky cell and band."""
    return sky.compute_cadence(*tables(spark, folder, "exposures"))


def nightly_sky_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sky area covered each night, counting overlaps once."""
    return sky_area.compute_nightly_sky_area(*tables(spark, folder, "exposures"))
