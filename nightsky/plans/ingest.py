"""Ingest delivered tables, feeds and image files into a catalog. All loads are idempotent."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit

from nightsky.functions.dates import Date, date_span, in_span, utc_date
from nightsky.operators.ephemeris import assign_periods
from nightsky.operators.exposures import merge_pointings
from nightsky.operators.ids import with_new_ids
from nightsky.operators.lookups import object_ids_by_name
from nightsky.plans.ids import assign_ids, last_id, note_id
from nightsky.plans.images import store_cutouts
from nightsky.plans.scope import night_spans
from nightsky.sources import ephemeris_feed, pointing_feed
from nightsky.sources.catalog import Catalog
from nightsky.sources.fits import read_cutout_files
from nightsky.sources.scratch import (
    materialize,
    materialize_with_aggregate,
    temporary_tables,
)
from nightsky.sources.tables import read_checked_table

REPORT_TABLES = ("objects", "nights", "detections", "photometry")

_SAMPLE_KEY = ["objid", "jd"]


@temporary_tables()
def import_tables(catalog: Catalog, folder: str, others: Sequence[str] = ()) -> None:
    """Overwrite the catalog's report tables, and any `others`, with validated copies of the delivered tables.

    Measurements and cutouts are partitioned by their detection's night. Measurements without a
    detection are quarantined.
    """
    tables = {
        name: read_checked_table(catalog.spark, folder, name)
        for name in (*REPORT_TABLES, *others)
    }
    detection_nights = tables["detections"].select("foundid", "nightid")
    tables["photometry_quarantine"] = tables["photometry"].join(
        detection_nights, "foundid", "left_anti"
    )
    tables["photometry"] = tables["photometry"].join(detection_nights, "foundid")
    if "cutouts" in tables:
        cutouts = (
            tables["cutouts"]
            .withColumnRenamed("nightid", "own_night")
            .join(detection_nights, "foundid", "left")
        )
        tables["cutouts"] = cutouts.withColumn(
            "nightid", coalesce("nightid", "own_night")
        )
    if "ephemerides" in tables:
        tables["ephemerides"] = assign_periods(tables["ephemerides"].distinct())
    with catalog.transaction():
        catalog.copy_in(tables)
        night_spans(catalog)


def quarantine_pointings(catalog: Catalog, messages: DataFrame) -> None:
    catalog.upsert(
        "pointing_quarantine", pointing_feed.get_rejected_pointings(messages)
    )


def load_pointings(
    catalog: Catalog, feed: DataFrame, date: Date | None = None, job: str = "ingest"
) -> DataFrame:
    """Upsert the latest valid message for each exposure into `exposures`, optionally for a single date.

    Also quarantines invalid messages and updates `nights`. Returns the feed's exposures as
    stored, with their `outcome`.
    """
    valid_filter_sql = "FILTER (WHERE reason IS NULL)"
    messages, (n_rejected, *id_range) = materialize_with_aggregate(
        pointing_feed.parse_pointings(feed),
        f"struct(count(reason), min(expid) {valid_filter_sql}, max(expid) {valid_filter_sql})",
    )
    # With no valid messages this predicate is never true, so the plans below are optimized to empty relations.
    in_id_range = col("expid").between(*id_range)
    pointings = pointing_feed.get_latest_pointings(messages.filter(in_id_range))
    if date is not None:
        pointings = pointings.filter(in_span("obsjd", date_span(date)))

    def upsert_exposures() -> DataFrame:
        merged, (n_changed, old_nights) = materialize_with_aggregate(
            merge_pointings(
                catalog.read("exposures").filter(in_id_range), pointings, job
            ),
            "struct(count_if(needs_write), collect_set(old_nightid) FILTER (WHERE needs_write))",
        )
        if n_changed or not _are_night_counts_current(catalog):
            update_nights(
                catalog,
                merged.selectExpr(
                    "stack(2, obsjd, 1, old_obsjd, -1) AS (obsjd, change)"
                ).dropna(),
            )
        nights = catalog.read("nights").select("night_date", "nightid")
        loaded = merged.withColumn("night_date", utc_date("obsjd")).join(
            nights, "night_date"
        )
        if n_changed:
            catalog.upsert("exposures", loaded.filter("needs_write"), within=old_nights)
        return loaded.filter(in_id_range)

    with catalog.transaction():
        return (
            catalog.together(
                upsert_exposures, partial(quarantine_pointings, catalog, messages)
            )[0]
            if n_rejected
            else upsert_exposures()
        )


@temporary_tables()
def update_nights(catalog: Catalog, moves: DataFrame) -> None:
    """Update the counts in `nights` for exposures about to be added (`change` 1) or removed (-1) at `obsjd`.

    Every date from the first to the last logged or observed date gets a row with a stable id.
    Logged nights keep the observatory's own count. Existing exposures are recounted once after each delivery.
    """
    nights = catalog.read("nights")
    base_counts = nights.filter("is_counted").select(
        "night_date", col("exposures").alias("change")
    )
    if not _are_night_counts_current(catalog):
        base_counts = catalog.read("exposures").select(
            utc_date("obsjd").alias("night_date"), lit(1).alias("change")
        )
    existing_nights = nights.selectExpr(
        "night_date", "nightid", "if(is_counted, NULL, exposures) AS logged"
    )
    active_filter_sql = "FILTER (WHERE logged IS NOT NULL OR counted > 0)"
    daily_counts, (first_date, last_date, max_id) = materialize_with_aggregate(
        base_counts.union(moves.select(utc_date("obsjd"), "change"))
        .unionByName(existing_nights, allowMissingColumns=True)
        .groupBy("night_date")
        .agg(
            F.sum("change").alias("counted"),
            F.max("nightid").alias("nightid"),
            F.max("logged").alias("logged"),
        ),
        f"struct(min(night_date) {active_filter_sql}, max(night_date) {active_filter_sql}, max(nightid))",
    )
    day_offsets = catalog.spark.range(
        0 if first_date is None else (last_date - first_date).days + 1, numPartitions=1
    )
    calendar = (
        day_offsets.select(
            date_add(lit(first_date), col("id").cast("int")).alias("night_date")
        )
        .join(daily_counts, "night_date", "left")
        .selectExpr(
            "*",
            "coalesce(logged, counted, 0) AS exposures",
            "logged IS NULL AS is_counted",
        )
    )
    with catalog.transaction():
        note_id(catalog, "nightid", max_id)
        new_dates = calendar.filter("nightid IS NULL")
        new_nights = with_new_ids(
            new_dates, "nightid", ["night_date"], last_id(catalog, "nightid"), lanes=1
        )
        catalog.replace(
            "nights", calendar.filter("nightid IS NOT NULL").unionByName(new_nights)
        )
        catalog.properties["nights_tallied"] = catalog.deliveries


def _are_night_counts_current(catalog: Catalog) -> bool:
    return catalog.properties.get("nights_tallied") == catalog.deliveries


def validate_samples(
    catalog: Catalog,
    feed: DataFrame,
    targets: Sequence[str] | None,
    start: Date | None,
    stop: Date | None,
) -> DataFrame:
    """Quarantine invalid records and return the latest valid samples. `objid` is null for new targets."""
    parsed = materialize(
        ephemeris_feed.parse_replies(
            ephemeris_feed.select_replies(feed, targets), start, stop
        )
    )
    matched_objects = catalog.read("objects").join(
        parsed.select("desg").distinct(), "desg", "left_semi"
    )
    samples = ephemeris_feed.get_latest_samples(parsed).join(
        materialize(object_ids_by_name(matched_objects)), "desg", "left"
    )
    quarantine = partial(
        catalog.upsert,
        "ephemeris_quarantine",
        ephemeris_feed.get_rejected_samples(parsed),
    )
    return catalog.together(partial(materialize, samples), quarantine)[0]


def register_targets(catalog: Catalog, samples: DataFrame) -> DataFrame:
    """Insert the samples' new targets into `objects` and return the samples with every `objid` populated."""
    new_designations = samples.filter("objid IS NULL").select("desg").distinct()
    with catalog.transaction():
        new_objects = catalog.append(
            "objects", assign_ids(catalog, new_designations, "objid", ["desg"])
        )
    joined = samples.join(
        new_objects.withColumnRenamed("objid", "new_objid"), "desg", "left"
    )
    return joined.withColumn("objid", coalesce("objid", "new_objid")).drop("new_objid")


def load_ephemerides(
    catalog: Catalog,
    feed: DataFrame,
    targets: Sequence[str] | None = None,
    start: Date | None = None,
    stop: Date | None = None,
) -> DataFrame:
    """Upsert the targets' samples into `ephemerides` and return them. All dates are loaded by default."""
    with catalog.transaction():
        samples = register_targets(
            catalog, validate_samples(catalog, feed, targets, start, stop)
        )
        merge_samples(catalog, samples)
    return samples


@temporary_tables()
def merge_samples(catalog: Catalog, samples: DataFrame, alone: bool = False) -> None:
    """Upsert samples by object and time or, if `alone` is set, replace all existing samples of their objects.

    Only period partitions with a replaced sample are rewritten. Delivered ephemerides are not yet
    partitioned by period, so the first merge rewrites the whole table.
    """
    existing = catalog.read("ephemerides")
    samples = samples.select(*catalog.read_plain("ephemerides").columns)
    merge_keys = (
        samples.select("objid").distinct() if alone else samples.select(*_SAMPLE_KEY)
    )
    is_delivered = catalog.is_attached("ephemerides")
    affected = (
        existing
        if is_delivered
        else existing.join(samples, "objid", "left_semi").filter(lit(not alone))
    )
    retained = affected.join(merge_keys, merge_keys.columns, "left_anti")
    merged = assign_periods(
        materialize(retained.drop("period").distinct().unionByName(samples))
    )
    if is_delivered:
        catalog.replace("ephemerides", merged)
    else:
        catalog.upsert(
            "ephemerides",
            merged.join(retained, [*_SAMPLE_KEY, "period"], "left_anti"),
            merge_keys,
        )


@temporary_tables()
def load_cutout_files(catalog: Catalog, path: str) -> None:
    """Load a folder of FITS files into `cutouts` and quarantine the invalid files.

    Images are partitioned by their detection's night, or null without one. Files are deduplicated by
    `foundid`, keeping the last by path. A file that has become valid is removed from quarantine.
    """
    files, id_range = materialize_with_aggregate(
        read_cutout_files(catalog.spark, path), "struct(min(foundid), max(foundid))"
    )
    detections = (
        catalog.read("detections")
        .filter(col("foundid").between(*id_range))
        .join(files, "foundid", "left_semi")
    )
    selected_files = (
        files.filter("reason IS NULL")
        .groupBy("foundid")
        .agg(F.max("file_path").alias("file_path"))
    )
    selected_files = materialize(
        selected_files.join(detections.select("foundid", "nightid"), "foundid", "left")
    )
    catalog.together(
        partial(note_id, catalog, "foundid", id_range[1]),
        partial(
            store_cutouts, catalog, files.join(selected_files, ["foundid", "file_path"])
        ),
        partial(
            catalog.upsert,
            "cutout_file_quarantine",
            files.filter("reason IS NOT NULL"),
            files.select("file_path"),
        ),
    )
