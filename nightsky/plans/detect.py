"""Search stage: match ephemerides to exposures and store the resulting detections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from nightsky.functions.dates import period_index
from nightsky.operators.lookups import collect_night_ids
from nightsky.operators.search import (
    error_box_matches,
    footprint_matches,
    get_time_span,
)
from nightsky.plans.ids import assign_ids, last_id
from nightsky.plans.scope import FULL_SCOPE, Scope
from nightsky.sources.catalog import Backlog, Catalog
from nightsky.sources.scratch import materialize, temporary_tables

DETECTION_KEY = ["objid", "expid"]


@temporary_tables()
def search(
    catalog: Catalog,
    scope: Scope = FULL_SCOPE,
    job: str = "search",
    error_boxes: bool = False,
    exposures: DataFrame | None = None,
    former: DataFrame | None = None,
) -> DataFrame:
    """Search the given exposures, or those in scope, for the targets in scope. Returns the new detections.

    Each (object, exposure) pair is stored once. It keeps its id from the `former` detections if it has
    one, and otherwise gets a new id. With `error_boxes`, exposures that overlap only a target's
    uncertainty region are also stored, in `near_misses`.
    """
    exposures = scope.read(catalog, "exposures") if exposures is None else exposures
    span = get_time_span(exposures)
    if span is None:
        return catalog.read("detections").limit(0)
    in_period = col("period").between(*(period_index(lit(time)) for time in span))
    ephemerides = scope.read(catalog, "ephemerides").filter(
        in_period | isnull("period")
    )
    match_fn = error_box_matches if error_boxes else footprint_matches
    with catalog.transaction():
        matches, _ = catalog.together(
            lambda: materialize(match_fn(ephemerides, exposures, span)),
            lambda: last_id(catalog, "foundid"),
        )
        if error_boxes:
            catalog.upsert(
                "near_misses",
                matches.filter("NOT on_image"),
                replacing=matches.select(*DETECTION_KEY),
            )
            matches = matches.filter("on_image")
        return _append_detections(catalog, scope, matches, job, former)


def find_nights_for_exposures(
    catalog: Catalog, exposures: DataFrame
) -> list[int] | None:
    """Return the night partitions that may contain detections on the exposures, or None if any partition may."""
    unindexed_nights = catalog.nights_due(Backlog.PROCESSING)
    if unindexed_nights is None:
        return None
    return sorted(
        {
            *unindexed_nights,
            *collect_night_ids(
                catalog.read("searched_exposures").join(exposures, "expid", "semi")
            ),
        }
    )


def _append_detections(
    catalog: Catalog,
    scope: Scope,
    matches: DataFrame,
    job: str,
    former: DataFrame | None,
) -> DataFrame:
    # Filter the existing detections first to avoid shuffling them.
    existing = Scope(scope.targets, find_nights_for_exposures(catalog, matches)).read(
        catalog, "detections"
    )
    existing_matches = existing.join(matches, DETECTION_KEY, "left_semi")
    new_detections = matches.join(existing_matches, DETECTION_KEY, "left_anti")
    if former is not None:
        # Join before assigning ids so that both joins share one shuffle.
        new_detections = new_detections.join(
            former.groupBy(*DETECTION_KEY).agg(F.min("foundid").alias("former_id")),
            DETECTION_KEY,
            "left",
        )
    new_detections = assign_ids(catalog, new_detections, "foundid", DETECTION_KEY)
    if former is not None:
        new_detections = new_detections.withColumn(
            "foundid", coalesce("former_id", "foundid")
        )
    return catalog.append("detections", new_detections.withColumn("found_by", lit(job)))
