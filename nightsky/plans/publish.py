"""Publish the tables and files consumed by users and web pages.

The web pages read from the catalog's `Site`. Products are published only from committed tables, and
their nights stay in the backlog until the write completes, so an interrupted job publishes them on the next run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from nightsky.functions.dates import Date, utc_date
from nightsky.operators.hot_groups import join_summary
from nightsky.operators.lightcurves import numbered_measurements
from nightsky.operators.lookups import (
    collect_night_ids,
    resolve_night_ids,
    with_designation,
    with_photometry_by_night,
    with_photometry,
)
from nightsky.operators.report import Report
from nightsky.operators.sky import build_sky_maps
from nightsky.operators.stacks import filter_stackable
from nightsky.plans import images
from nightsky.plans.ingest import REPORT_TABLES
from nightsky.plans.scope import FULL_SCOPE, Scope
from nightsky.session import run_concurrently
from nightsky.sources.catalog import Backlog, Catalog
from nightsky.sources.lightcurve_csv import write_lightcurves
from nightsky.sources.schemas import FRAMES, STACK_KEY
from nightsky.sources.scratch import materialize, temporary_tables

CHANNEL = "channel"
DEFAULT_TITLE = "Sky Survey"


def publish_snapshot(catalog: Catalog, nights: Sequence[int] | None = None) -> None:
    """Rebuild the denormalized detection table for the given nights (default: all)."""
    scope = Scope(nights=nights)
    is_partitioned = not catalog.is_attached("photometry")
    detections = with_designation(
        scope.read(catalog, "detections"), catalog.read("objects")
    )
    with_dates = detections.join(catalog.read("nights"), "nightid", "left")
    photometry = scope.read(catalog, "photometry")
    snapshot = (
        with_photometry_by_night(with_dates, photometry)
        if is_partitioned
        else with_photometry(with_dates, photometry, "left")
    )
    catalog.site.replace("snapshot", snapshot, nights, clustered=is_partitioned)
    catalog.mark_done(Backlog.SNAPSHOT, nights)


@temporary_tables()
def publish_sky_maps(catalog: Catalog, nights: Sequence[int] | None = None) -> None:
    """Rebuild the sky map of each coordinate frame for the given nights (default: all)."""
    scope = Scope(nights=nights)
    cells = materialize(
        build_sky_maps(
            scope.read(catalog, "exposures"), scope.read(catalog, "detections")
        )
    )
    sky_maps = {f"sky_{frame}": cells.filter(col("frame") == frame) for frame in FRAMES}
    run_concurrently(
        catalog.spark,
        *(
            partial(catalog.site.replace, name, df, nights)
            for name, df in sky_maps.items()
        ),
    )
    catalog.mark_done(Backlog.SKY_MAPS, nights)


def publish_previews(catalog: Catalog, nights: Sequence[int] | None = None) -> None:
    """Publish the stored previews for the given nights (default: all), skipping stacks with no remaining members."""
    scope = Scope(nights=nights)
    stack_keys = (
        filter_stackable(images.get_detections_with_cutouts(catalog, scope))
        .select(*STACK_KEY)
        .distinct()
    )
    catalog.site.replace(
        "previews",
        scope.read(catalog, "previews").join(stack_keys, list(STACK_KEY)),
        nights,
    )
    catalog.mark_done(Backlog.PREVIEWS, nights)


# Maps each backlog to its publish function and the products that function writes.
_PUBLISHERS = {
    Backlog.SNAPSHOT: (publish_snapshot, ["snapshot"]),
    Backlog.SKY_MAPS: (publish_sky_maps, [f"sky_{frame}" for frame in FRAMES]),
    Backlog.PREVIEWS: (publish_previews, ["previews"]),
}


def refresh_site(catalog: Catalog, *backlogs: Backlog) -> None:
    """Incrementally refresh the products of the given backlogs (default: all), rebuilding only changed nights."""

    def refresh_backlog(backlog: Backlog) -> None:
        publish_fn, products = _PUBLISHERS[backlog]
        pending_nights = (
            catalog.nights_due(backlog)
            if all(map(catalog.site.has, products))
            else None
        )
        if pending_nights != []:
            publish_fn(catalog, pending_nights)

    catalog.together(
        *(partial(refresh_backlog, backlog) for backlog in backlogs or _PUBLISHERS)
    )


def set_destination(catalog: Catalog, destination: str | None) -> None:
    """Set the publish destination for later jobs, if one is given. Changing it marks all products as pending."""
    if destination not in (None, catalog.properties.get("site")):
        with catalog.transaction():
            catalog.properties.update(
                dict.fromkeys(map(str, _PUBLISHERS)), site=destination
            )


def publish_site(catalog: Catalog, destination: str | None = None) -> None:
    """Refresh the snapshot, sky maps and previews of the whole archive at `destination`.

    Defaults to the catalog's most recent destination. Missing and stale previews are built first.
    """
    set_destination(catalog, destination)
    pending_nights = [
        catalog.nights_due(backlog)
        for backlog in (Backlog.PREVIEWS, Backlog.PROCESSING)
    ]
    pending_scope = Scope(
        nights=None if None in pending_nights else sorted(set().union(*pending_nights))
    )
    images.stack_and_preview(catalog, pending_scope, use_files=False)
    refresh_site(catalog)


def publish_night(catalog: Catalog, date: Date) -> DataFrame:
    """Publish the snapshot and the sky maps, previews and target list for `date`. Return the target list."""
    scope = Scope.of(catalog, date=date)
    previews = images.rebuild_previews(catalog, scope).withColumnRenamed(
        "levels", "preview"
    )
    targets = (
        with_photometry(
            scope.read(catalog, "detections"), scope.read(catalog, "photometry"), "left"
        )
        .groupBy(*STACK_KEY)
        .agg(
            count("*").alias("n_detections"),
            avg("vmag").alias("mean_vmag"),
            F.min("mag").alias("min_mag"),
            F.max("ostat").alias("max_ostat"),
        )
    )
    targets = with_designation(
        _with_deepest_stack(targets, previews, "preview"), catalog.read("objects")
    )
    catalog.together(
        partial(refresh_site, catalog, Backlog.SNAPSHOT),
        partial(publish_sky_maps, catalog, scope.nights),
        partial(publish_previews, catalog, scope.nights),
        partial(catalog.site.replace, "night_targets", targets, scope.nights),
    )
    return scope.narrow(catalog.site.read("night_targets")).drop("nightid")


@temporary_tables()
def export_lightcurves(catalog: Catalog, path: str, scope: Scope = FULL_SCOPE) -> None:
    """Export the photometry in scope as CSV files to a new directory at `path`."""
    scope = scope.located(catalog)
    detections = scope.read(catalog, "detections")
    photometry = scope.read(catalog, "photometry")
    write_lightcurves(
        numbered_measurements(detections, photometry, catalog.read("objects")), path
    )


@temporary_tables()
def send_report(
    catalog: Catalog,
    base_url: str,
    title: str,
    date: Date | None = None,
    user: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Upsert the report message for one night (default: the latest) into the `outbox` table and return it.

    The recipient is `user` if given, otherwise the channel. The outbox consumer is responsible for posting it.
    A dry run returns the message without persisting anything. An unknown date produces no message.
    """
    night_ids = resolve_night_ids(catalog.read("nights"), date)
    message = _build_messages(catalog, base_url, title, night_ids)
    if dry_run:
        return catalog.spark.createDataFrame(message.toArrow())
    recipient = CHANNEL if user is None else f"user:{user}"
    return catalog.upsert(
        "outbox", message.withColumn("recipient", lit(recipient)), within=night_ids
    ).drop("recipient")


@temporary_tables()
def archive_reports(
    catalog: Catalog, base_url: str, title: str, date: Date | None = None
) -> None:
    """Rebuild the messages in the `reports` table for every night, or only for `date` if given."""
    nights = Scope.of(catalog, date=date).nights
    catalog.replace(
        "reports", _build_messages(catalog, base_url, title, nights), nights
    )


def get_detection_details(catalog: Catalog, selected: DataFrame) -> DataFrame:
    """Return stored detections in `selected` with designation, date, photometry, `n_stacked` and `stack_centre`."""
    scope = Scope(nights=collect_night_ids(selected))
    # A search assigns IDs above all existing ones, so for its results this filter prunes older rows before the joins.
    in_range = col("foundid").between(
        *selected.selectExpr("min(foundid)", "max(foundid)").first()
    )
    detections = (
        scope.read(catalog, "detections")
        .filter(in_range)
        .join(selected, "foundid", "left_semi")
    )
    photometry = (
        scope.read(catalog, "photometry")
        .filter(in_range)
        .join(selected, "foundid", "left_semi")
    )
    enriched = with_designation(
        with_photometry(detections, photometry, "left"), catalog.read("objects")
    )
    centres = scope.read(catalog, "stacks").withColumn(
        "stack_centre", expr("pixels[int(size(pixels) DIV 2)]")
    )
    return _with_deepest_stack(enriched, centres, "stack_centre").withColumn(
        "night_date", utc_date("obsjd")
    )


def _with_deepest_stack(df: DataFrame, stacks: DataFrame, column: str) -> DataFrame:
    """Add `n_stacked` and `column` from each row's stack. If it has several sizes, use the one with most members."""
    deepest = stacks.groupBy(*STACK_KEY).agg(
        expr(f"max(struct(size(members) AS n, side, {column})) AS deepest")
    )
    return join_summary(df, deepest, STACK_KEY, "left").selectExpr(
        *df.columns, "coalesce(bigint(deepest.n), 0) AS n_stacked", f"deepest.{column}"
    )


def _build_messages(
    catalog: Catalog, base_url: str, title: str, nights: Sequence[int] | None
) -> DataFrame:
    tables = {name: catalog.read(name) for name in REPORT_TABLES}
    tables["photometry"] = Scope(nights=nights).read(catalog, "photometry")
    return Report(**tables, base_url=base_url, nightids=nights).messages(title)
