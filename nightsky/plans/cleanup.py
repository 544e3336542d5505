"""Jobs that delete rows from a catalog and audit its integrity. Each job commits atomically.

The files listed in `product_files` are never modified or deleted. A file removed from that table is
added to `files_to_delete`, for the owner of the storage to clean up.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from nightsky.operators import upkeep
from nightsky.operators.lookups import collect_night_ids
from nightsky.plans.ids import last_id
from nightsky.plans.scope import FULL_SCOPE, Scope, night_spans
from nightsky.sources.catalog import Catalog
from nightsky.sources.schemas import STACK_KEY
from nightsky.sources.scratch import (
    materialize,
    materialize_with_aggregate,
    temporary_tables,
)

_PER_DETECTION_TABLES = ("cutouts", "projections")
_PER_STACK_TABLES = ("stacks", "previews")


def purge_targets(catalog: Catalog, scope: Scope) -> DataFrame:
    """Delete the ephemerides, detections, near misses and photometry of the targets in scope.

    Their images become orphans, which `remove_orphans` reports and deletes. Returns the deleted detections.
    """
    return catalog.together(
        partial(clean_detections, catalog, scope),
        partial(clean_ephemerides, catalog, scope),
    )[0]


@temporary_tables()
def clean_ephemerides(catalog: Catalog, scope: Scope) -> None:
    """Delete the ephemerides of the targets in scope."""
    catalog.delete(
        "ephemerides",
        materialize(scope.read(catalog, "ephemerides").select("objid").distinct()),
    )


@temporary_tables()
def clean_detections(
    catalog: Catalog, scope: Scope, products: bool = False
) -> DataFrame:
    """Delete the detections and near misses in scope. See `remove_detections`."""
    key = "objid" if scope.targets is not None and scope.span is None else "foundid"
    with catalog.transaction():
        catalog.delete(
            "near_misses",
            scope.read(catalog, "near_misses").select("objid", "expid"),
            scope.nights,
        )
        return remove_detections(
            catalog, scope.read(catalog, "detections"), products, key
        )


@temporary_tables()
def remove_detections(
    catalog: Catalog,
    detections: DataFrame,
    products: bool = False,
    key: str = "foundid",
) -> DataFrame:
    """Delete detections and their photometry, plus their images if `products` is set. Returns the detections.

    `key` may be `objid` if `detections` includes every detection of those objects on those nights. That
    key set is far smaller, so Spark can broadcast it instead of shuffling the archive.
    """
    to_delete, nights = materialize_with_aggregate(
        detections.select("foundid", "nightid"), "collect_set(nightid)"
    )
    if nights:
        ids = to_delete.select("foundid")
        keys = (
            ids if key == "foundid" else materialize(detections.select(key).distinct())
        )
        steps = [
            partial(catalog.delete, "detections", keys, nights),
            partial(replace_measurements, catalog, to_delete),
        ]
        with catalog.transaction():
            if products:
                steps.append(partial(remove_images, catalog, ids, Scope(nights=nights)))
            else:
                catalog.properties["orphans_removed"] = None
            # Record the id high-water mark and night spans first, so ids are not reused and dependent scores can be found.
            catalog.together(
                partial(last_id, catalog, "foundid"), partial(night_spans, catalog)
            )
            catalog.together(*steps)
    return detections


def replace_measurements(
    catalog: Catalog, leaving: DataFrame, arriving: DataFrame | None = None
) -> None:
    """Delete the photometry of the `leaving` detections, which must include `nightid`, and insert the `arriving` rows.

    Delivered photometry has no `nightid`. The first write partitions it by night, so later writes avoid a full rewrite.
    """
    nights = collect_night_ids(leaving)
    ids = leaving.select("foundid")
    existing = catalog.read("photometry")
    if nights and catalog.is_attached("photometry"):
        retained = existing.drop("nightid").join(ids, "foundid", "left_anti")
        retained = retained.join(
            catalog.read("detections").select("foundid", "nightid"), "foundid", "left"
        )
        catalog.replace(
            "photometry",
            retained if arriving is None else retained.unionByName(arriving),
        )
    elif arriving is None:
        catalog.delete("photometry", ids, nights)
    else:
        catalog.upsert("photometry", arriving, ids, nights)


def remove_images(catalog: Catalog, ids: DataFrame, scope: Scope = FULL_SCOPE) -> None:
    """Delete the cutouts of the given `foundid`s on the nights in scope, and every image derived from them."""

    def get_affected_keys(df: DataFrame, *key_columns: str) -> DataFrame:
        return df.join(ids, "foundid", "left_semi").select(*key_columns).distinct()

    def mark_files_for_deletion() -> None:
        if not catalog.is_empty("product_files"):
            stale_files = catalog.append(
                "files_to_delete",
                get_affected_keys(catalog.read("product_files"), "kind", "file_path"),
            )
            catalog.delete("product_files", stale_files)

    keys_by_table = dict.fromkeys(_PER_DETECTION_TABLES, ids)
    for name in _PER_STACK_TABLES:
        members = scope.read(catalog, name).selectExpr(
            *STACK_KEY, "explode(members) AS foundid"
        )
        keys_by_table[name] = get_affected_keys(members, *STACK_KEY)
    deletions = (
        partial(
            catalog.delete, name, keys_by_table[name], scope.partitions(catalog, name)
        )
        for name in keys_by_table
    )
    catalog.together(mark_files_for_deletion, *deletions)


@temporary_tables()
def remove_orphans(catalog: Catalog, measurements: bool = True) -> DataFrame:
    """Delete the image products and, if `measurements` is set, the photometry that reference a missing detection.

    Returns the orphaned cutouts, measurements and listed files.
    """
    detections, cutouts, files = map(
        catalog.read, ("detections", "cutouts", "product_files")
    )
    photometry = catalog.read("photometry").filter(lit(measurements))
    referenced_ids = [
        df.select("foundid")
        for df in (files, photometry, *map(catalog.read, _PER_DETECTION_TABLES))
    ]
    referenced_ids += [
        catalog.read(name).selectExpr("explode(members)") for name in _PER_STACK_TABLES
    ]
    orphan_ids = materialize(
        reduce(DataFrame.union, referenced_ids)
        .join(detections, "foundid", "left_anti")
        .distinct()
    )
    with catalog.transaction():
        last_id(catalog, "foundid")
        catalog.together(
            partial(remove_images, catalog, orphan_ids),
            partial(
                replace_measurements,
                catalog,
                photometry.join(orphan_ids, "foundid", "left_semi"),
            ),
        )
        if measurements:
            catalog.properties["orphans_removed"] = catalog.deliveries
    return upkeep.find_orphan_products(detections, cutouts, photometry, files)


def may_have_orphans(catalog: Catalog) -> bool:
    """Return whether tables were delivered, or detections deleted without their images, since `remove_orphans` ran."""
    return catalog.properties.get("orphans_removed") != catalog.deliveries


def run_audit(catalog: Catalog) -> DataFrame:
    """Overwrite the `audit` table with the catalog's current integrity problems and return it."""
    tables = map(
        catalog.read, ("objects", "nights", "exposures", "detections", "photometry")
    )
    catalog.replace("audit", upkeep.find_integrity_problems(*tables))
    return catalog.read("audit")
