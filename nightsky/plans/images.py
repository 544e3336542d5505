"""Image processing stages. Each processes the pending work in its scope, or everything in scope with `force`.

A stage first builds its work list from ids alone and materializes it. It then reads pixel data only
from the nights on that list. A small list is broadcast, so the join does not shuffle the pixel data.

Products are written to the `projections`, `stacks` and `previews` tables. The `product_files` table
lists products that legacy programs wrote as files; those also count as complete.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from nightsky.functions.criteria import filter_complete_images
from nightsky.operators import upkeep
from nightsky.operators.cutouts import (
    extract_cutouts,
    count_failed_downloads,
    summarize_landed_exposures,
    sun_aligned_images,
    with_angular_side,
    with_default_side,
)
from nightsky.operators.hot_groups import join_summary
from nightsky.operators.lookups import collect_night_ids, filter_by_nights
from nightsky.operators.stacks import (
    build_nightly_stacks,
    build_previews,
    filter_stackable,
)
from nightsky.plans import cleanup
from nightsky.plans.scope import FULL_SCOPE, Scope
from nightsky.session import pixel_batches
from nightsky.sources.catalog import Backlog, Catalog
from nightsky.sources.schemas import STACK_KEY, TABLES
from nightsky.sources.scratch import (
    materialize,
    materialize_with_aggregate,
    temporary_tables,
)
from nightsky.sources.tables import conform_to_schema

# Catalog property that sets the angular size of new cutouts. If unset, the default size in pixels is used.
CUTOUT_ARCMIN = "cutout_arcmin"

_DISTINCT_DATES_SQL = "array_distinct(flatten(collect_set(dates)))"


@temporary_tables()
def cut_out(
    catalog: Catalog,
    tiles: DataFrame,
    scope: Scope = FULL_SCOPE,
    force: bool = False,
    arcmin: float | None = None,
) -> DataFrame:
    """Extract cutouts for detections without a complete one, and fill gaps in previously extracted cutouts.

    Delivered cutouts are skipped unless `force` is set. `arcmin` overrides the catalog's cutout size.
    Returns the new and changed cutouts.
    """
    return _extract_and_store_cutouts(
        catalog,
        tiles,
        materialize(summarize_landed_exposures(tiles)),
        scope,
        force,
        arcmin,
    )


@temporary_tables()
def cut_out_due(catalog: Catalog, tiles: DataFrame) -> None:
    """Run `cut_out` incrementally, reading only the nights whose data or landed tiles have changed."""
    landed, nights = materialize(summarize_landed_exposures(tiles)), catalog.nights_due(
        Backlog.PROCESSING
    )
    if nights is not None:
        nights = sorted(
            {*nights, *_find_nights_with_changed_tiles(catalog, tiles, landed)}
        )
    scope = Scope(nights=nights)

    def update_searched_exposures() -> None:
        searched = (
            scope.read(catalog, "detections").select("expid", "nightid").distinct()
        )
        searched, dates = materialize_with_aggregate(
            searched.join(landed, "expid", "left"), _DISTINCT_DATES_SQL
        )
        failure_counts = count_failed_downloads(_filter_by_dates(tiles, dates))
        catalog.replace(
            "searched_exposures", searched.join(failure_counts, "expid", "left"), nights
        )

    if nights != []:
        catalog.together(
            partial(
                _extract_and_store_cutouts,
                catalog,
                tiles,
                landed,
                scope,
                force=False,
                arcmin=None,
            ),
            update_searched_exposures,
        )


def store_cutouts(catalog: Catalog, cutouts: DataFrame) -> DataFrame:
    """Upsert the new and changed cutouts and return them.

    Everything derived from a replaced cutout is deleted so that downstream stages rebuild it.
    """
    if catalog.is_empty("cutouts"):
        return catalog.append("cutouts", cutouts)
    with pixel_batches(catalog.spark):
        cutouts, nights = materialize_with_aggregate(
            conform_to_schema(cutouts, TABLES["cutouts"]), "collect_set(nightid)"
        )
    scope = Scope(nights=[*nights, None])
    existing = scope.read(catalog, "cutouts").join(cutouts, "foundid", "left_semi")
    existing = materialize(existing.select("foundid", "content_hash", "is_whole"))
    replaced = existing.join(cutouts, ["foundid", "content_hash"], "left_anti")
    n_complete, n_failed = replaced.selectExpr(
        "count_if(is_whole)", "count_if(NOT is_whole)"
    ).first()
    with catalog.transaction():
        if n_complete:
            stale_ids = materialize(filter_complete_images(replaced).select("foundid"))
            stale_photometry = (
                scope.read(catalog, "photometry")
                .filter("is_own")
                .join(stale_ids, "foundid", "left_semi")
            )
            catalog.together(
                partial(cleanup.remove_images, catalog, stale_ids, scope),
                partial(cleanup.replace_measurements, catalog, stale_photometry),
            )
        partitions_to_check = scope.partitions(catalog, "cutouts") if n_failed else ()
        # Usually every cutout is new or changed, so the join and its shuffle of pixel data can be skipped.
        all_changed = n_complete + n_failed == existing.count()
        changed = (
            cutouts
            if all_changed
            else cutouts.join(existing, ["foundid", "content_hash"], "left_anti")
        )
        return catalog.upsert(
            "cutouts", changed, replaced.select("foundid"), partitions_to_check
        )


@temporary_tables()
def project(
    catalog: Catalog, scope: Scope = FULL_SCOPE, force: bool = False
) -> DataFrame:
    """Build and store a Sun-aligned projection for each complete cutout that lacks one."""
    pending = get_detections_with_cutouts(catalog, scope).filter(
        "sun_pa_deg IS NOT NULL"
    )
    if not force:
        pending = materialize(pending)
        completed = (
            _get_completed_products(catalog, scope)
            .filter("kind = 'projection'")
            .join(pending, "foundid", "left_semi")
        )
        pending = pending.join(completed, "foundid", "left_anti")
    projections = sun_aligned_images(*load_pending_cutouts(catalog, pending))
    return catalog.upsert(
        "projections", projections, within=scope.nights if force else (), clustered=True
    )


@temporary_tables()
def stack(
    catalog: Catalog,
    scope: Scope = FULL_SCOPE,
    force: bool = False,
    use_files: bool = True,
) -> DataFrame:
    """Build and store the nightly stacks that are missing or whose members have changed.

    Stacks are built from the cutouts: resampling is cheaper than reading the projections back, and
    projections that exist only as files may not be readable. If `use_files` is false, stacks that exist
    only as files are rebuilt too.
    """
    members = filter_stackable(get_detections_with_cutouts(catalog, scope))
    if not force:
        members = materialize(members)
        members = join_summary(
            members,
            _get_completed_stacks(catalog, scope, members, use_files),
            STACK_KEY,
            "left_anti",
        )
    stacks = build_nightly_stacks(*load_pending_cutouts(catalog, members))
    return catalog.upsert("stacks", stacks, within=scope.nights, clustered=True)


@temporary_tables()
def preview(
    catalog: Catalog, scope: Scope = FULL_SCOPE, force: bool = False
) -> DataFrame:
    """Build and store a preview for each stack whose preview is missing or has different members."""
    stacks = scope.read(catalog, "stacks")
    nights = scope.nights
    if not force and not catalog.is_empty("previews"):
        pending = stacks.join(
            scope.read(catalog, "previews"), [*STACK_KEY, "members_hash"], "left_anti"
        )
        pending, nights = materialize_with_aggregate(
            pending.select(*STACK_KEY), "collect_set(nightid)"
        )
        stacks = filter_by_nights(stacks, nights).join(
            pending, list(STACK_KEY), "left_semi"
        )
    return catalog.upsert("previews", build_previews(stacks), within=nights)


def stack_and_preview(
    catalog: Catalog, scope: Scope = FULL_SCOPE, use_files: bool = True
) -> None:
    if scope.nights != []:
        stack(catalog, scope, use_files=use_files)
        preview(catalog, scope)


def rebuild_previews(catalog: Catalog, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Rebuild every preview in scope, including those whose stack currently exists only as a file."""
    return catalog.upsert(
        "previews",
        build_previews(stack(catalog, scope, force=True)),
        within=scope.nights,
    )


def list_pending_work(
    catalog: Catalog, scope: Scope = FULL_SCOPE, force: bool = False
) -> DataFrame:
    """Return each stage's pending work or, with `force`, everything it would reprocess."""
    detections, cutouts, photometry = (
        scope.read(catalog, name) for name in ("detections", "cutouts", "photometry")
    )
    return upkeep.find_pending_work(
        detections, cutouts, _get_completed_products(catalog, scope), photometry, force
    )


def get_detections_with_cutouts(catalog: Catalog, scope: Scope) -> DataFrame:
    """Return the detections in scope that have a complete cutout, with the cutout's night partition."""
    cutouts = filter_complete_images(scope.read(catalog, "cutouts")).selectExpr(
        "foundid", "nightid AS cutout_night"
    )
    detections = scope.read(catalog, "detections").select(
        "foundid", *STACK_KEY, "zeropoint", "sun_pa_deg"
    )
    return detections.join(cutouts, "foundid")


def load_pending_cutouts(
    catalog: Catalog, pending: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the cutout partitions needed by `pending` (rows of `get_detections_with_cutouts`), and `pending` materialized."""
    pending, nights = materialize_with_aggregate(
        pending, "flatten(collect_set(array(cutout_night)))"
    )
    return filter_by_nights(catalog.read("cutouts"), nights), pending


def _extract_and_store_cutouts(
    catalog: Catalog,
    tiles: DataFrame,
    landed: DataFrame,
    scope: Scope,
    force: bool,
    arcmin: float | None,
) -> DataFrame:
    pending = (
        scope.read(catalog, "detections")
        .select("foundid", "nightid", "expid", "x", "y")
        .join(landed, "expid")
    )
    arcmin = arcmin or catalog.properties.get(CUTOUT_ARCMIN)
    pending = (
        with_angular_side(pending, catalog.read("exposures"), arcmin)
        if arcmin
        else with_default_side(pending)
    )
    existing = filter_complete_images(scope.read(catalog, "cutouts"))
    if not force:
        pending = pending.join(
            existing.selectExpr("foundid", "has_gaps", "side AS stored_side"),
            "foundid",
            "left",
        )
        pending = pending.filter("has_gaps IS NOT FALSE").withColumn(
            "side", coalesce("stored_side", "side")
        )
    pending, dates = materialize_with_aggregate(pending, _DISTINCT_DATES_SQL)
    if not dates:
        return existing.limit(0)
    # Carry over existing pixels, since tiles used by a previous run may no longer be in the landing folder.
    previous = existing.filter("side IS NOT NULL").join(pending, "foundid", "left_semi")
    pending = pending.join(
        previous.selectExpr("foundid", "side", "pixels AS earlier"),
        ["foundid", "side"],
        "left",
    )
    return store_cutouts(
        catalog, extract_cutouts(pending, _filter_by_dates(tiles, dates))
    )


def _find_nights_with_changed_tiles(
    catalog: Catalog, tiles: DataFrame, landed: DataFrame
) -> list[int]:
    """Return the nights with changed tiles. Failures are recounted, as a retry can fix a tile without changing the listing."""
    searched = catalog.read("searched_exposures").withColumnsRenamed(
        {"tiles_hash": "seen", "n_failed": "had_failed"}
    )
    searched = searched.join(landed, "expid").withColumn(
        "dates", expr("if(had_failed > 0, dates, NULL)")
    )
    nights, dates = searched.selectExpr(
        "collect_set(nightid) FILTER (WHERE NOT seen <=> tiles_hash)",
        _DISTINCT_DATES_SQL,
    ).first()
    if dates:
        recounted = searched.filter("had_failed > 0").join(
            count_failed_downloads(_filter_by_dates(tiles, dates)), "expid", "left"
        )
        nights += collect_night_ids(recounted.filter("NOT had_failed <=> n_failed"))
    return nights


def _filter_by_dates(tiles: DataFrame, dates: list) -> DataFrame:
    return tiles.filter(col("night_date").isin(dates))


def _get_completed_products(catalog: Catalog, scope: Scope) -> DataFrame:
    """Return the (`kind`, `foundid`) pairs of completed products, whether stored as files or table rows."""
    return (
        upkeep.filter_written_files(catalog.read("product_files"))
        .select("kind", "foundid")
        .union(scope.read(catalog, "projections").selectExpr("'projection'", "foundid"))
        .union(scope.read(catalog, "stacks").selectExpr("'stack'", "explode(members)"))
        .union(
            scope.read(catalog, "previews").selectExpr("'preview'", "explode(members)")
        )
    )


def _get_completed_stacks(
    catalog: Catalog, scope: Scope, members: DataFrame, use_files: bool
) -> DataFrame:
    """Return the stacks that are stored with up-to-date members, or whose pixels no downstream stage needs.

    A stack that exists only as a file qualifies if its preview also exists and no search has since
    added a detection for its object, night and band.
    """
    key = list(STACK_KEY)
    stored_members = scope.read(catalog, "stacks").selectExpr(
        "'row' AS kind",
        "string(struct(objid, nightid, band)) AS file_path",
        "explode(members) AS foundid",
    )
    files = upkeep.filter_written_files(catalog.read("product_files")).filter(
        f"{use_files} AND kind IN ('stack', 'preview')"
    )
    files = files.join(
        materialize(files.join(members, "foundid", "left_semi")),
        ["kind", "file_path"],
        "left_semi",
    )
    search_results = (
        scope.read(catalog, "detections")
        .filter("found_by IS NOT NULL")
        .selectExpr(*key, "'search' AS kind")
    )
    return (
        upkeep.match_stack_files(members, stored_members.unionByName(files))
        .select(*key, "kind")
        .unionByName(search_results)
        .groupBy(*key)
        .agg(
            *(
                expr(f"bool_or(kind = '{kind}') AS has_{kind}")
                for kind in ("row", "stack", "preview", "search")
            )
        )
        .filter("has_row OR (has_stack AND has_preview AND NOT has_search)")
    )
