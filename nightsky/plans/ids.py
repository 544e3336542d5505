"""Surrogate key assignment and high-water mark tracking for a catalog's id columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightsky.operators.ids import with_new_ids
from nightsky.sources.catalog import Catalog
from nightsky.sources.scratch import materialize_with_aggregate

# Foreign keys are not enforced, so an id that appears only as a dangling reference also counts as used.
_TABLES_BY_ID_COLUMN = {
    "foundid": (
        "detections",
        "photometry",
        "cutouts",
        "product_files",
        "vettings",
        "photometry_quarantine",
    ),
    "objid": ("objects", "ephemerides", "detections"),
    "nightid": ("nights", "exposures", "detections", "cutouts"),
}


def last_id(catalog: Catalog, column: str) -> int:
    """Return the highest id ever used. Call this before deleting rows so that their ids are never reused.

    The tables are scanned once after each delivery. After that, jobs that add ids maintain the high-water mark.
    """
    if catalog.properties.get(f"{column}_tallied") != catalog.deliveries:
        ids = reduce(
            DataFrame.union,
            (
                catalog.read(name).select(column)
                for name in _TABLES_BY_ID_COLUMN[column]
            ),
        )
        with catalog.transaction():
            note_id(catalog, column, ids.agg(F.max(column)).first()[0])
            catalog.properties[f"{column}_tallied"] = catalog.deliveries
    return catalog.properties[f"last_{column}"]


def note_id(catalog: Catalog, column: str, used: int | None) -> None:
    with catalog.transaction():
        catalog.properties[f"last_{column}"] = max(
            used or 0, catalog.properties.get(f"last_{column}", 0)
        )


def assign_ids(
    catalog: Catalog, df: DataFrame, column: str, key_columns: Sequence[str]
) -> DataFrame:
    """Assign each row an id that the catalog has never used. `key_columns` must uniquely identify the rows."""
    with_ids, max_id = materialize_with_aggregate(
        with_new_ids(df, column, key_columns, last_id(catalog, column)),
        f"max({column})",
    )
    note_id(catalog, column, max_id)
    return with_ids
