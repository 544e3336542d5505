"""Merge-on-read tables with one current row per object, where each micro-batch updates only a few rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from nightsky.sources.catalog import Catalog
from nightsky.sources.schemas import TABLES

MAX_VERSIONS = 32


def upsert_current(
    catalog: Catalog, name: str, rows: DataFrame, max_versions: int = MAX_VERSIONS
) -> None:
    """Upsert `rows` by `objid`, appending them as a new version.

    A batch writes only its own rows. Every `max_versions` batches, the table is compacted to drop superseded rows.
    """
    version = catalog.properties.get(f"version_of_{name}", 0) + 1
    with catalog.transaction():
        if version % max_versions == 0:
            catalog.replace(
                name, read_current(catalog, name).withColumn("version", lit(0))
            )
        catalog.append(name, rows.withColumn("version", lit(version)))
        catalog.properties[f"version_of_{name}"] = version


def read_current(
    catalog: Catalog, name: str, objects_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest version of each object's row, limited to the objects in `objects_df` if given."""
    df = (
        catalog.read(name)
        if objects_df is None
        else catalog.read(name).join(objects_df, "objid", "left_semi")
    )
    return (
        df.groupBy("objid")
        .agg(max_by(struct(*TABLES[name].types), "version").alias("row"))
        .select("row.*")
    )
