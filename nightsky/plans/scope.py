"""Filters that select the subset of a catalog that a stage processes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightsky.functions.dates import Date, Span, in_span
from nightsky.operators.lookups import (
    is_in_ids,
    resolve_night_ids,
    object_ids_by_name,
    filter_by_nights,
)
from nightsky.sources.catalog import Backlog, Catalog
from nightsky.sources.scratch import materialize_with_aggregate

# The catalog partitions these tables by their detection's night, but attached input files may not follow that layout.
_DETECTION_NIGHT_TABLES = ("cutouts", "photometry")


@dataclass(frozen=True)
class Scope:
    """Filters on `objid`, `nightid` and `obsjd`. None means no filter.

    `targets` is either a short list of IDs, pushed down to the Parquet scans, or an `objid` DataFrame of any size.
    """

    targets: Sequence[int] | DataFrame | None = None
    nights: Sequence[int | None] | None = None
    span: Span | None = None
    foundids: DataFrame | None = None

    @classmethod
    def of(
        cls,
        catalog: Catalog,
        targets: Sequence[str] | None = None,
        date: Date | None = None,
    ) -> Scope:
        """Build a scope from object designations and a date. Unknown values match nothing."""
        object_ids = None
        if targets is not None:
            matched = object_ids_by_name(
                catalog.read("objects").filter(col("desg").isin(list(targets)))
            )
            # Safe to collect: at most one row per requested designation.
            object_ids = [row.objid for row in matched.collect()]
        return cls(
            object_ids,
            None if date is None else resolve_night_ids(catalog.read("nights"), date),
        )

    def located(self, catalog: Catalog) -> Scope:
        """Add the targets' nights and stored `foundids` to a targets-only scope. Return other scopes unchanged.

        This lets tables without an `objid` column be filtered at scan time instead of after a shuffle.
        """
        if self.targets is None or self.nights is not None or self.span is not None:
            return self
        detections = self.read(catalog, "detections").select("foundid", "nightid")
        detections, nights = materialize_with_aggregate(
            detections, "collect_set(nightid)"
        )
        return replace(self, nights=nights, foundids=detections.select("foundid"))

    def widened(
        self, catalog: Catalog, days_before: float = 0, days_after: float = 0
    ) -> Scope:
        """Expand the scope to all nights overlapping its time ranges padded by the given days, keeping its targets."""
        spans = night_spans(catalog)
        if self.nights is None and self.span is None:
            return self
        scope_spans = (
            [self.span]
            if self.span
            else [spans[night] for night in self.nights if night in spans]
        )
        padded_spans = [
            (start - days_before, stop + days_after) for start, stop in scope_spans
        ]
        nights = [
            night
            for night, (first, last) in spans.items()
            if any(first <= hi and last >= lo for lo, hi in padded_spans)
        ]
        return replace(self, nights=nights, span=self.span and padded_spans[0])

    def partitions(
        self, catalog: Catalog, table_name: str
    ) -> Sequence[int | None] | None:
        """Return the table's night partitions that may contain rows in scope, or None if none can be pruned."""
        return (
            None
            if table_name in _DETECTION_NIGHT_TABLES and catalog.is_attached(table_name)
            else self.nights
        )

    def read(self, catalog: Catalog, table_name: str) -> DataFrame:
        """Read a table, applying each filter for which it has a column."""
        return replace(self, nights=self.partitions(catalog, table_name)).narrow(
            catalog.read(table_name)
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        if "nightid" in df.columns:
            df = filter_by_nights(df, self.nights)
        if self.span is not None and "obsjd" in df.columns:
            df = df.filter(in_span("obsjd", self.span))
        if (
            self.foundids is not None
            and "foundid" in df.columns
            and "objid" not in df.columns
        ):
            df = df.join(self.foundids, "foundid", "left_semi")
        if self.targets is None or "objid" not in df.columns:
            return df
        if isinstance(self.targets, DataFrame):
            return df.join(self.targets, "objid", "left_semi")
        return df.filter(is_in_ids("objid", self.targets))


FULL_SCOPE = Scope()


def night_spans(catalog: Catalog) -> dict[int, Span]:
    """Return the min and max `obsjd` of all detections ever stored in each night partition.

    A detection's time is not guaranteed to fall on its night's date, so these ranges are used to map times to nights.
    They are cached in the catalog properties, and only nights that changed since the last call are scanned.
    """
    spans = {
        night: (first, last)
        for night, first, last in catalog.properties.get("night_spans", ())
    }
    if (changed_nights := catalog.nights_due(Backlog.NIGHT_SPANS)) != []:
        time_ranges = (
            filter_by_nights(catalog.read("detections"), changed_nights)
            .groupBy("nightid")
            .agg(F.min("obsjd"), F.max("obsjd"))
        )
        for night, *bounds in time_ranges.collect():
            bounds += spans.get(night, ())
            spans[night] = min(bounds), max(bounds)
        with catalog.transaction():
            catalog.properties["night_spans"] = [
                [night, *span] for night, span in spans.items()
            ]
            catalog.mark_done(Backlog.NIGHT_SPANS)
    return spans
