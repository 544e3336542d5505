"""Serving layer for the website: plain Parquet at stable paths of the form `<product>/nightid=<n>/`.

A product is written to a staging folder under `_builds` and renamed into place once it is complete.
The previous version is moved to `_superseded`. The leading underscore hides both folders from
Parquet readers, and an operator may expire their contents.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from nightsky.sources.folder import Folder
from nightsky.sources.schemas import SITE_TABLES
from nightsky.sources.tables import write_table

_BUILDS_DIR = "_builds"
_SUPERSEDED_DIR = "_superseded"


class Site:
    """The published products under `path`. Only one job may publish there at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def has(self, product: str) -> bool:
        return (self.folder / product).exists()

    def read(self, product: str) -> DataFrame:
        """Read the product as external readers see it, or return an empty DataFrame if it was never published."""
        paths = [(self.folder / product).path] if self.has(product) else []
        return self.folder.spark.read.schema(SITE_TABLES[product].stored_ddl).parquet(
            *paths
        )

    def replace(
        self,
        product: str,
        df: DataFrame,
        nights: Collection[int] | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the product, or only its partitions for `nights`, with `df`. See `write_table` for `clustered`.

        A failed or killed staging write does not affect readers. The swap is not atomic: each folder is
        briefly missing between two renames. If the job is killed in that window, rerunning it restores the folder.
        """
        staging = (self.folder / _BUILDS_DIR).new_folder(f"{product}-")
        try:
            write_table(df, SITE_TABLES[product], staging.path, clustered)
            for subdir in (
                [""] if nights is None else [f"nightid={night}" for night in nights]
            ):
                _swap_with_rollback(
                    staging / subdir,
                    self.folder / product / subdir,
                    self.folder / _SUPERSEDED_DIR / staging.name / subdir,
                )
        finally:
            staging.discard()

    def unused_folders(self) -> list[str]:
        """List superseded versions and orphaned staging folders, which are safe to delete while no job is running."""
        hidden_folders = (self.folder / _BUILDS_DIR, self.folder / _SUPERSEDED_DIR)
        return [
            (folder / name).path for folder in hidden_folders for name in folder.names()
        ]


def _swap_with_rollback(staged: Folder, published: Folder, backup: Folder) -> None:
    if published.exists():
        published.move_to(backup)
    try:
        if staged.exists():
            staged.move_to(published)
    except BaseException:
        if backup.exists() and not published.exists():
            backup.move_to(published)
        raise
