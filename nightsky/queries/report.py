"""Queries for the nightly report and its underlying counts and lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightsky.functions.dates import Date
from nightsky.operators import lookups, nightly, uncertainty
from nightsky.operators.report import Report
from nightsky.plans.ingest import REPORT_TABLES
from nightsky.plans.publish import DEFAULT_TITLE, archive_reports, send_report
from nightsky.queries.inputs import BASE_URL, create_scratch_catalog, tables


def comet_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify objects as comets based on their designations."""
    return lookups.classify_comets(*tables(spark, folder, "objects"))


def comet_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Return every comet detection with its designation and night date."""
    detections, objects, nights = tables(
        spark, folder, "detections", "objects", "nights"
    )
    comets = lookups.with_designation(
        lookups.filter_comets(detections, objects), objects
    )
    return comets.join(nights, "nightid", "left").select(
        "foundid", "objid", "desg", "night_date", "obsjd", "vmag"
    )


def photometry_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each measurement to the object, night and time of its detection."""
    measurements = lookups.with_photometry(
        *tables(spark, folder, "detections", "photometry")
    )
    return measurements.select(
        "foundid", "objid", "nightid", "obsjd", "band", "mag", "mag_err", "ostat"
    )


def designation_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return every detection with its object's designation, or null if the object is unknown."""
    return lookups.with_designation(
        *tables(spark, folder, "detections", "objects")
    ).select("foundid", "objid", "desg")


def latest_night_comets(
    spark: SparkSession, folder: str, date: Date | None = None
) -> DataFrame:
    """Return the comet detections and their measurements for `date` (default: the latest night)."""
    return nightly.get_nightly_comet_detections(
        *tables(spark, folder, "nights", "objects", "detections", "photometry"), date
    )


def uncertainty_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Count the detections and objects per night that pass and fail the report's uncertainty filter."""
    return uncertainty.uncertainty_filter_stats(*tables(spark, folder, "detections"))


def magnitude_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the comets with low position uncertainty per night, in total and in four magnitude bins."""
    detections, objects, nights = tables(
        spark, folder, "detections", "objects", "nights"
    )
    return nightly.magnitude_coverage(
        nightly.aggregate_comet_detections(detections, objects),
        nights.drop("exposures"),
    )


def comet_total(spark: SparkSession, folder: str) -> DataFrame:
    """Count the comets with low position uncertainty per night, regardless of magnitude."""
    return magnitude_coverage(spark, folder).select("nightid", "night_date", "n_total")


def brightest_comets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each night's five brightest comets with low position uncertainty."""
    detections, objects = tables(spark, folder, "detections", "objects")
    ranked = nightly.brightest_comets(
        nightly.aggregate_comet_detections(detections, objects)
    )
    return lookups.with_designation(ranked, objects).select(
        "nightid", "objid", "position", "desg", "mean_vmag"
    )


def best_observed_comets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each night's top five comets by detection count, plus any with more than nine detections."""
    detections, objects = tables(spark, folder, "detections", "objects")
    top_comets = nightly.best_observed_comets(
        nightly.aggregate_comet_detections(detections, objects)
    )
    ranked = nightly.with_nightly_rank(
        top_comets.select("nightid", "objid", "n_detections"), -col("n_detections")
    )
    return lookups.with_designation(ranked, objects).select(
        "nightid", "objid", "position", "desg", "n_detections"
    )


def outburst_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each night's objects with a stored outburst statistic of at least 3."""
    detections, photometry, objects = tables(
        spark, folder, "detections", "photometry", "objects"
    )
    candidates = lookups.with_designation(
        nightly.outburst_candidates(detections, photometry), objects
    )
    return candidates.select("nightid", "objid", "desg", "max_ostat", "n_flagged")


def uncertainty_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in each object's position uncertainty between consecutive detections."""
    history = uncertainty.uncertainty_history(*tables(spark, folder, "detections"))
    return history.select(
        "foundid", "objid", "last_obsjd", "last_ra3sig", "last_dec3sig", "rate"
    )


def ephemeris_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each night's objects whose uncertainty dropped sharply, which suggests a revised orbit."""
    detections, objects = tables(spark, folder, "detections", "objects")
    ranked = nightly.with_nightly_rank(
        uncertainty.find_ephemeris_updates(detections), -col("max_rate")
    )
    return lookups.with_designation(ranked, objects).select(
        "nightid", "objid", "position", "desg", "max_rate"
    )


def uncertainty_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute position uncertainty quantiles per night, separately for comets and other objects."""
    return uncertainty.uncertainty_quantiles(
        *tables(spark, folder, "detections", "objects")
    )


def rolling_distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct objects and comets detected in a trailing 30-day window for each night."""
    return nightly.rolling_distinct_targets(
        *tables(spark, folder, "nights", "detections", "objects")
    )


def target_links(
    spark: SparkSession, folder: str, base_url: str = BASE_URL
) -> DataFrame:
    """Format every entry in the report's four lists as a chat link with its value."""
    return Report(*tables(spark, folder, *REPORT_TABLES), base_url).links()


def report_sections(
    spark: SparkSession, folder: str, base_url: str = BASE_URL
) -> DataFrame:
    """Render each night's four report lists as text."""
    return Report(*tables(spark, folder, *REPORT_TABLES), base_url).sections()


def summary_text(
    spark: SparkSession, folder: str, base_url: str = BASE_URL
) -> DataFrame:
    """Render each night's summary paragraph, or a notice that nothing was observed."""
    return (
        Report(*tables(spark, folder, *REPORT_TABLES), base_url)
        .summaries()
        .select("nightid", "night_date", "text")
    )


def nightly_report(
    spark: SparkSession,
    folder: str,
    date: Date | None = None,
    base_url: str = BASE_URL,
    title: str = DEFAULT_TITLE,
) -> DataFrame:
    """Write the chat message for `date` (default: the latest night) to the outbox and return it."""
    return send_report(
        create_scratch_catalog(spark, folder, *REPORT_TABLES), base_url, title, date
    )


def report_archive(
    spark: SparkSession,
    folder: str,
    base_url: str = BASE_URL,
    title: str = DEFAULT_TITLE,
) -> DataFrame:
    """Archive the chat message for every night and return the stored messages."""
    catalog = create_scratch_catalog(spark, folder, *REPORT_TABLES)
    archive_reports(catalog, base_url, title)
    return catalog.read_plain("reports")
