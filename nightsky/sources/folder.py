"""Lightweight metadata operations on any file system that Spark can read."""

from __future__ import annotations

import re
import threading
import uuid

from pyspark.sql import SparkSession

_rename_lock = threading.Lock()


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subdirectory, without creating it."""
        return OwnedFolder(self, prefix)

    def arrow_uri(self) -> str:
        """Return the fully qualified URI for PyArrow, which treats a path without a scheme as local to each node."""
        filesystem, path = self._resolve()
        return re.sub(
            "^s3a:", "s3:", filesystem.makeQualified(path).toUri().toASCIIString()
        )

    def qualified_path(self) -> str:
        """Return the path including its scheme, as Spark's readers report it."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString().rstrip("/")

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        filesystem, path = self._resolve()
        return (
            sorted(entry.getPath().getName() for entry in filesystem.listStatus(path))
            if self.exists()
            else []
        )

    def move_to(self, target: Folder) -> None:
        """Rename the directory without overwriting. The target must not exist."""
        (filesystem, path), (_, target_path) = self._resolve(), target._resolve()
        filesystem.mkdirs(target_path.getParent())
        if target.exists() or not filesystem.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        filesystem, path = (self / name)._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Returns False if it already exists.

        Safety across processes depends on the file system's rename, which never overwrites on HDFS.
        """
        filesystem, path = (self / name)._resolve()
        _, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._resolve()
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _rename_lock:
            created = not filesystem.exists(path) and filesystem.rename(temp_path, path)
        if not created:
            filesystem.delete(temp_path, False)
            if not filesystem.exists(path):
                raise OSError(f"could not create {self.path}/{name}")
        return created

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Folder):
    """A randomly named directory owned by the current run. The library never deletes any other directory."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def discard(self) -> None:
        filesystem, path = self._resolve()
        filesystem.delete(path, True)
