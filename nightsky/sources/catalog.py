"""A catalog of Parquet tables with atomic replacement of individual night partitions.

Overwriting Parquet partitions in place cannot empty a partition, and an interrupted write corrupts
the table. Instead, every write goes to a new directory, `<table>/write=<id>/nightid=<n>/`, and a
versioned JSON manifest lists the active directories. Readers see a change only once its manifest
is committed, and committed files are never modified or deleted.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from enum import Enum
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from nightsky.session import run_concurrently
from nightsky.sources.folder import Folder, OwnedFolder
from nightsky.sources.manifest import ConflictError, Manifest, Partition, TableFiles
from nightsky.sources.schemas import TABLES, Table
from nightsky.sources.site import Site
from nightsky.sources.tables import (
    conform_to_schema,
    is_clustered,
    read_table,
    write_table,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Backlog(Enum):
    """Downstream tasks and their input tables. A night must be reprocessed when its input data changes."""

    PROCESSING = (
        "detections",
        "cutouts",
        "photometry",
        "product_files",
        "projections",
        "stacks",
        "previews",
    )
    SNAPSHOT = ("objects", "detections", "photometry")
    SKY_MAPS = ("exposures", "detections")
    PREVIEWS = ("previews", "detections")
    NIGHT_SPANS = ("detections",)


class Catalog:
    """Transactional access to the tables under `root`. An unwritten table reads as empty, with its schema.

    Use one instance per job. Jobs may run concurrently as long as none modifies what another reads or writes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._history = self.folder / "_manifests"
        self._manifest = Manifest().latest(self._history)
        self._scans: dict[str, DataFrame] = {}
        self._consulted: set[str] = set()
        self._uncommitted: list[OwnedFolder] | None = None
        self._lock = threading.Lock()

    @property
    def properties(self) -> dict:
        """Small JSON values, such as stream offsets, that are committed atomically with the tables."""
        return self._manifest.properties

    @property
    def site(self) -> Site:
        """The most recently configured publish destination, defaulting to the catalog's `site` directory."""
        return Site(
            self.spark, self.properties.get("site") or (self.folder / "site").path
        )

    @property
    def deliveries(self) -> int:
        """The number of external table loads. Each load invalidates the aggregates that jobs maintain."""
        return self.properties.get("deliveries", 0)

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        self._manifest, self._scans, self._consulted = (
            self._manifest.latest(self._history),
            {},
            set(),
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made inside the block atomically. Nested blocks join the outer transaction."""
        if self._uncommitted is not None:
            yield
            return
        base_manifest, self._uncommitted, commit_started = (
            self._manifest.copy(),
            [],
            False,
        )
        try:
            yield
            commit_started = True
            self._manifest = self._manifest.commit(
                self._history, base_manifest, self._consulted
            )
        except BaseException as error:
            self._manifest, self._scans = base_manifest, {}
            # Except on a conflict, a failed commit may still have written the manifest, so keep its directories.
            if not commit_started or isinstance(error, ConflictError):
                for folder in self._uncommitted:
                    folder.discard()
            raise
        finally:
            self._uncommitted = None

    def together(self, *steps: Callable[[], object]) -> list:
        """Run steps concurrently in one transaction. The steps must write to different tables."""
        with self.transaction():
            return run_concurrently(self.spark, *steps)

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table, including its metadata columns. Later writes do not affect it."""
        with self._lock:
            self._consulted.add(name)
            if name not in self._scans:
                self._scans[name] = self._scan(name, self._files(name))
            return self._scans[name]

    def read_plain(self, name: str) -> DataFrame:
        """Return the table with only its declared columns."""
        return self.read(name).selectExpr(*TABLES[name].types)

    def is_attached(self, name: str) -> bool:
        return self._files(name).attached is not None

    def is_empty(self, name: str) -> bool:
        """Return whether the table has no data files."""
        return not (self._files(name).writes or self.is_attached(name))

    def nights_due(self, backlog: Backlog) -> list[int] | None:
        """Return the nights that changed since they were last processed, or None if all may have changed."""
        self._consulted.add(str(backlog))
        return self.properties.get(str(backlog))

    def mark_done(
        self, backlog: Backlog, nights: Collection[int] | None = None
    ) -> None:
        """Remove the given nights (default: all) from a backlog."""
        with self.transaction(), self._lock:
            pending = self.nights_due(backlog)
            self.properties[str(backlog)] = (
                [] if nights is None else pending and sorted(set(pending) - set(nights))
            )

    def attach(self, source_dir: str, *names: str) -> None:
        """Register external tables in place, without copying or ever modifying their files."""
        with self.transaction():
            self.properties["deliveries"] = self.deliveries + 1
            for name in names:
                self._record(name, TableFiles(attached=str(source_dir)), changed=None)

    def copy_in(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite tables with copies of external data."""
        with self.transaction():
            self.properties["deliveries"] = self.deliveries + 1
            self.together(
                *(partial(self.replace, name, df) for name, df in tables.items())
            )

    def create_missing(self, *names: str) -> None:
        """Create an empty table for each name that does not exist yet."""
        with self.transaction():
            for name in set(names) - set(self._manifest.tables):
                self._record(name, TableFiles(), changed=())

    def replace(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        clustered: bool = False,
    ) -> None:
        """Drop the given partitions (default: all) and append `df`. See `write_table` for `clustered`."""
        with self.transaction():
            self._add(name, self._write(name, df, clustered), dropping=partitions)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows whose keys are known to be new, and return them as stored."""
        return self.upsert(name, df, within=())

    def upsert(
        self,
        name: str,
        df: DataFrame,
        replacing: DataFrame | None = None,
        within: Collection[Partition] | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Upsert `df`, replacing existing rows with the same key or, if given, all rows matching `replacing`.

        `within` limits the partitions searched for existing rows (default: all). Returns the new rows as stored.
        See `write_table` for `clustered`.
        """
        with self.transaction():
            new_files = self._write(name, df, clustered)
            written_df = self._scan(name, new_files)
            self.delete(
                name,
                (
                    written_df.select(*TABLES[name].key)
                    if replacing is None
                    else replacing
                ),
                within,
            )
            self._add(name, new_files, dropping=())
        return written_df

    def delete(
        self, name: str, keys_df: DataFrame, within: Collection[Partition] | None = None
    ) -> None:
        """Delete the rows that match `keys_df`, using all of its columns as the join key.

        Scans only the partitions in `within` (default: all) and rewrites only those containing a match.
        The rewrite shuffles only if it would otherwise produce small files.
        """
        if self.is_empty(name) or (within is not None and not within):
            return
        table, table_df = TABLES[name], self.read(name)
        candidates_df = (
            table_df
            if within is None
            else table_df.filter(_partition_predicate(table, within))
        )
        matched_df = candidates_df.join(keys_df, keys_df.columns, "left_semi")
        if affected := [
            row[0]
            for row in matched_df.select(table.partition or lit(None))
            .distinct()
            .collect()
        ]:
            retained_df = table_df.filter(_partition_predicate(table, affected)).join(
                keys_df, keys_df.columns, "left_anti"
            )
            self.replace(name, retained_df, affected, is_clustered(retained_df, table))

    def compact(self, name: str, max_writes: int = 1) -> None:
        """Compact the partitions that appends have spread over more than `max_writes` directories."""
        write_counts = Counter(
            partition
            for partitions in self._files(name).writes.values()
            for partition in partitions
        )
        if fragmented := [
            partition for partition, count in write_counts.items() if count > max_writes
        ]:
            self.replace(
                name,
                self.read(name).filter(_partition_predicate(TABLES[name], fragmented)),
                fragmented,
            )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned write directories, which an operator can delete while no job is running."""
        return [
            (self.folder / name / write_dir).path
            for name in sorted(set(self.folder.names()) & set(TABLES))
            for write_dir in (self.folder / name).names()
            if write_dir not in self._files(name).writes
        ] + self.site.unused_folders()

    def _write(self, name: str, df: DataFrame, clustered: bool = False) -> TableFiles:
        """Write `df` to a new directory, which is deleted if the transaction rolls back."""
        partition_col = TABLES[name].partition
        folder = (self.folder / name).new_folder("write=w")
        self._uncommitted.append(folder)
        write_table(df, TABLES[name], folder.path, clustered)
        if not partition_col:
            return TableFiles({folder.name: [None]})
        values = [
            entry.partition("=")[2]
            for entry in folder.names()
            if entry.startswith(partition_col)
        ]
        partitions = [
            None if value == _NULL_PARTITION else int(value) for value in values
        ]
        if not partitions:
            folder.discard()
        return TableFiles({folder.name: partitions} if partitions else {})

    def _add(
        self, name: str, new_files: TableFiles, dropping: Collection[Partition] | None
    ) -> None:
        is_full_overwrite = dropping is None or (
            dropping and not TABLES[name].partition
        )
        changed = (
            None
            if is_full_overwrite
            else set(dropping).union(*new_files.writes.values()) - {None}
        )
        self._record(
            name, self._files(name).without(dropping).with_writes(new_files), changed
        )

    def _scan(self, name: str, files: TableFiles) -> DataFrame:
        table = TABLES[name]
        root = (self.folder / name).path
        dfs = []
        if files.attached:
            external_df = conform_to_schema(
                read_table(self.spark, files.attached, name), table
            )
            dfs.append(external_df.filter(~_partition_predicate(table, files.dropped)))
        if files.writes:
            paths = [
                f"{root}/{write_dir}/{_partition_dir(table, p)}"
                for write_dir, partitions in files.writes.items()
                for p in partitions
            ]
            reader = self.spark.read.schema(table.stored_ddl).option("basePath", root)
            dfs.append(reader.parquet(*paths).selectExpr(*table.stored_types))
        if not dfs:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in table.stored_types.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        return reduce(DataFrame.unionByName, dfs)

    def _files(self, name: str) -> TableFiles:
        return self._manifest.tables.get(name, TableFiles())

    def _record(
        self, name: str, files: TableFiles, changed: Collection[int] | None
    ) -> None:
        with self._lock:
            self._manifest.tables[name] = files
            self._scans.pop(name, None)
            for backlog in Backlog:
                if (
                    name in backlog.value
                    and (pending := self.nights_due(backlog)) is not None
                ):
                    self.properties[str(backlog)] = (
                        None if changed is None else sorted({*pending, *changed})
                    )


def _partition_dir(table: Table, partition: Partition) -> str:
    return (
        f"{table.partition}={_NULL_PARTITION if partition is None else partition}"
        if table.partition
        else ""
    )


def _partition_predicate(table: Table, partitions: Collection[Partition]) -> Column:
    """Build a filter for the given partitions. It never evaluates to null, so it is safe to negate."""
    values = ", ".join(
        str(partition) for partition in partitions if partition is not None
    )
    partition_col = table.partition or "NULL"
    in_predicate = (
        f"{partition_col} IS NOT NULL AND {partition_col} IN ({values})"
        if values
        else "false"
    )
    return expr(
        f"{partition_col} IS NULL OR {in_predicate}"
        if None in partitions
        else in_predicate
    )
