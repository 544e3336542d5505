"""Versioned manifests that track which directories make up each table in a catalog."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from nightsky.sources.folder import Folder

# A partition value: a night or period number. An unpartitioned table has the single partition None.
Partition = int | None


class ConflictError(RuntimeError):
    """A concurrent job modified data that this job read or wrote. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class TableFiles:
    """The locations of a table's current data.

    `writes` maps each write directory to its active partitions. `attached` is a directory of
    external tables that supplies all partitions except those in `dropped`.
    """

    writes: dict[str, list[Partition]] = field(default_factory=dict)
    attached: str | None = None
    dropped: list[Partition] = field(default_factory=list)

    def without(self, partitions: Collection[Partition] | None) -> TableFiles:
        if partitions is None:
            return TableFiles()
        to_drop = set(partitions)
        remaining = {
            write_dir: [value for value in values if value not in to_drop]
            for write_dir, values in self.writes.items()
        }
        return replace(
            self,
            writes={
                write_dir: values for write_dir, values in remaining.items() if values
            },
            dropped=(
                [*self.dropped, *(to_drop - set(self.dropped))] if self.attached else []
            ),
        )

    def with_writes(self, other: TableFiles) -> TableFiles:
        return replace(self, writes=self.writes | other.writes)


@dataclass
class Manifest:
    """A versioned snapshot of a catalog's tables and properties, such as stream offsets."""

    version: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    def copy(self) -> Manifest:
        return Manifest(self.version, dict(self.tables), dict(self.properties))

    def latest(self, folder: Folder) -> Manifest:
        """Return the latest manifest in `folder`, or this one if no newer version has been committed."""
        if not (folder / _manifest_file_name(self.version + 1)).exists():
            return self
        data = json.loads(
            folder.read_text(
                max(name for name in folder.names() if name.endswith(".json"))
            )
        )
        return Manifest(
            **data
            | {
                "tables": {
                    name: TableFiles(**files) for name, files in data["tables"].items()
                }
            }
        )

    def commit(
        self, folder: Folder, base: Manifest, read_set: Collection[str]
    ) -> Manifest:
        """Commit the changes made since `base` on top of the latest manifest, and return the result.

        Raises `ConflictError` if another job has changed the same tables or properties, or any in `read_set`.
        """
        tables, properties = self._changes_since(base)
        while tables or properties:
            latest = base.latest(folder)
            if conflicts := {*tables, *properties, *read_set} & set().union(
                *latest._changes_since(base)
            ):
                raise ConflictError(
                    f"changed by another job: {', '.join(sorted(conflicts))}"
                )
            merged = Manifest(
                latest.version + 1,
                latest.tables | tables,
                latest.properties | properties,
            )
            if folder.create_text(
                _manifest_file_name(merged.version), json.dumps(asdict(merged))
            ):
                return merged
        return self

    def _changes_since(self, base: Manifest) -> list[dict]:
        pairs = ((self.tables, base.tables), (self.properties, base.properties))
        return [
            {key: value for key, value in new.items() if old.get(key) != value}
            for new, old in pairs
        ]


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"
