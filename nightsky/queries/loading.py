"""Queries for ingesting tables and feeds and maintaining catalog consistency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from nightsky.functions.dates import Date, utc_date
from nightsky.operators import upkeep
from nightsky.operators.exposures import build_night_calendar
from nightsky.operators.hot_groups import join_summary
from nightsky.operators.lookups import (
    resolve_night_ids,
    object_ids_by_name,
    filter_by_nights,
    lookup_photometry,
    with_designation,
)
from nightsky.plans import cleanup, images, ingest
from nightsky.plans.scope import Scope
from nightsky.queries.inputs import (
    DATE,
    EPHEMERIS_DATES,
    create_scratch_catalog,
    tables,
)
from nightsky.sources.pointing_feed import parse_pointings
from nightsky.sources.schemas import POINTING_VALUE_COLUMNS, SAMPLE_VALUE_COLUMNS
from nightsky.sources.scratch import materialize
from nightsky.sources.tables import read_checked_table, read_table


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the schemas of the four report tables and count rows and nulls per column."""
    profiles = (
        upkeep.profile_columns(name, read_checked_table(spark, folder, name))
        for name in ingest.REPORT_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


def latest_night(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog inventory for the latest night by date."""
    return night_by_date(spark, folder, None)


def night_by_date(
    spark: SparkSession, folder: str, date: Date | None = DATE
) -> DataFrame:
    """Return the catalog inventory for `date`, or no rows if the date is unknown."""
    objects, nights, detections, photometry = tables(
        spark, folder, *ingest.REPORT_TABLES
    )
    night_ids = resolve_night_ids(nights, date)
    night_detections = filter_by_nights(detections, night_ids)
    return upkeep.build_night_inventory(
        objects,
        filter_by_nights(nights, night_ids),
        night_detections,
        lookup_photometry(night_detections, photometry),
    )


def catalog_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the four report tables into the night-partitioned catalog and return per-night counts."""
    catalog = create_scratch_catalog(spark, folder)
    ingest.import_tables(catalog, folder)
    return upkeep.build_night_inventory(*map(catalog.read, ingest.REPORT_TABLES))


def pointing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid pointing feed messages and return them with their rejection reasons."""
    catalog = create_scratch_catalog(spark, folder)
    ingest.quarantine_pointings(
        catalog, parse_pointings(read_table(spark, folder, "pointing_feed"))
    )
    return catalog.read_plain("pointing_quarantine")


def exposure_ingest(
    spark: SparkSession, folder: str, date: Date | None = None
) -> DataFrame:
    """Load the pointing feed and return every exposure with its load outcome."""
    catalog = create_scratch_catalog(spark, folder, "exposures", "nights")
    loaded = ingest.load_pointings(
        catalog, read_table(spark, folder, "pointing_feed"), date
    )
    return (
        catalog.read("exposures")
        .join(loaded.select("expid", "outcome"), "expid", "left")
        .fillna({"outcome": "kept"})
        .select(
            "expid",
            utc_date("obsjd").alias("night_date"),
            *POINTING_VALUE_COLUMNS,
            "outcome",
        )
    )


def night_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pointing feed and return the night calendar, including dates without exposures."""
    catalog = create_scratch_catalog(spark, folder, "exposures", "nights")
    ingest.load_pointings(catalog, read_table(spark, folder, "pointing_feed"))
    return build_night_calendar(catalog.read("exposures"), catalog.read("nights"))


def ephemeris_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ephemeris feed and return the merged ephemeris of every target in it."""
    catalog = create_scratch_catalog(
        spark, folder, "objects", "ephemerides", "detections"
    )
    loaded = ingest.load_ephemerides(
        catalog, read_table(spark, folder, "ephemeris_feed"), None, *EPHEMERIS_DATES
    )
    targets = with_designation(
        loaded.select("objid").distinct(), catalog.read("objects")
    )
    return (
        join_summary(catalog.read_plain("ephemerides"), targets, ["objid"])
        .distinct()
        .join(
            loaded.selectExpr("objid", "jd", "true AS from_feed"),
            ["objid", "jd"],
            "left",
        )
        .selectExpr(
            "desg",
            "jd",
            "objid",
            "from_feed IS NOT NULL AS from_feed",
            *SAMPLE_VALUE_COLUMNS,
        )
    )


def pending_work(spark: SparkSession, folder: str) -> DataFrame:
    """List the pending work for each pipeline stage."""
    return images.list_pending_work(
        create_scratch_catalog(
            spark, folder, "detections", "cutouts", "product_files", "photometry"
        )
    )


def stale_stacks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nightly stacks that must be built or rebuilt because their members changed."""
    detections, cutouts, product_files = tables(
        spark, folder, "detections", "cutouts", "product_files"
    )
    return upkeep.find_stale_stacks(
        materialize(upkeep.get_stack_members(detections, cutouts)),
        upkeep.filter_written_files(product_files),
    )


def orphan_products(spark: SparkSession, folder: str) -> DataFrame:
    """Delete and list the measurements and image products whose detection no longer exists."""
    catalog = create_scratch_catalog(
        spark, folder, "detections", "cutouts", "photometry", "product_files"
    )
    return cleanup.remove_orphans(catalog)


def target_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Purge the objects listed in the ephemeris feed and count the remaining rows per object."""
    catalog = create_scratch_catalog(
        spark, folder, "objects", "ephemerides", "detections", "photometry"
    )
    objects = catalog.read("objects")
    original_detections = catalog.read("detections")
    targets = get_feed_object_ids(spark, folder)
    removed = cleanup.purge_targets(catalog, Scope(targets))
    dfs_to_count = {
        "n_listed": objects,
        "n_purged": targets,
        "n_samples": catalog.read("ephemerides").select("objid", "jd").distinct(),
        "n_detections": catalog.read("detections"),
        "n_measured": original_detections.join(
            catalog.read("photometry"), "foundid", "left_semi"
        ),
        "n_removed": removed,
    }
    return upkeep.count_rows_per_object(dfs_to_count).selectExpr(
        "objid",
        "n_purged > 0 AS purged",
        "n_samples",
        "n_detections",
        "n_measured",
        "n_removed",
    )


def catalog_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run data quality checks and return the rows that would break or distort the report."""
    return cleanup.run_audit(
        create_scratch_catalog(spark, folder, *ingest.REPORT_TABLES, "exposures")
    )


def get_feed_object_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `objid` of each known object listed in the ephemeris feed, regardless of its reply content."""
    objects, feed = tables(spark, folder, "objects", "ephemeris_feed")
    designations = feed.select(trim("desg").alias("desg"))
    return materialize(
        object_ids_by_name(objects)
        .join(designations, "desg", "left_semi")
        .select("objid")
    )
