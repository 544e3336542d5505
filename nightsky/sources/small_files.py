"""Reader for directories that contain a large number of small files.

Spark's built-in file reader holds the entire listing on the driver and launches a task for every few dozen
files. This reader lists files on the executors into a table and sets the task count from the total file size.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from nightsky.session import PIXEL_BATCH_BYTES
from nightsky.sources.folder import Folder
from nightsky.sources.scratch import materialize_with_aggregate

_BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 4 << 10
_LISTING_BATCH_SIZE = 10_000


def read_small_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Return the `path` and `content` of each non-empty, non-hidden file under `path` that ends in `suffix`.

    Falls back to Spark's reader for globs, single files and file systems that PyArrow cannot open.
    """
    folder = Folder(spark, path)
    try:
        filesystem, root = FileSystem.from_uri(folder.arrow_uri())
        is_dir = filesystem.get_file_info(root).type == FileType.Directory
    except (OSError, pa.ArrowException):
        is_dir = False
    if not is_dir:
        reader = spark.read.format("binaryFile").options(
            pathGlobFilter=f"*{suffix}", recursiveFileLookup="true"
        )
        return reader.load(path).select("path", "content")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with filesystem.open_input_file(root + name) as file:
                records.append({"name": name, "content": file.read()})
            n_bytes += len(records[-1]["content"])
            if n_bytes >= PIXEL_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records)
                records, n_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    names_df, cost_bytes = _list_files(spark, filesystem, root, suffix)
    n_tasks = max(
        spark.sparkContext.defaultParallelism, cost_bytes // _BYTES_PER_TASK + 1
    )
    files_df = names_df.repartition(n_tasks, "name").mapInArrow(
        read_files, "name string, content binary"
    )
    return files_df.select(
        concat(lit(folder.qualified_path()), "name").alias("path"), "content"
    )


def _list_files(
    spark: SparkSession, filesystem: FileSystem, root: str, suffix: str
) -> tuple[DataFrame, int]:
    """List files breadth-first, returning each `name` relative to `root` and the total read cost in bytes."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parent in (name for batch in batches for name in batch["name"].to_pylist()):
            entries = filesystem.get_file_info(FileSelector(root + parent))
            for start in range(0, len(entries), _LISTING_BATCH_SIZE):
                records = [
                    {
                        "name": f"{parent}/{entry.base_name}",
                        "is_file": entry.is_file,
                        "size": entry.size or 0,
                    }
                    for entry in entries[start : start + _LISTING_BATCH_SIZE]
                    if entry.type == FileType.Directory
                    or (entry.size and entry.base_name.endswith(suffix))
                    if not _is_hidden(entry.base_name)
                ]
                if records:
                    yield pa.RecordBatch.from_pylist(records)

    totals_expr = f"struct(count_if(NOT is_file), sum(size + {_OPEN_COST_BYTES}) FILTER (WHERE is_file))"
    dirs_df = spark.range(1, numPartitions=1).selectExpr("'' AS name")
    file_dfs = []
    total_cost = 0
    while True:
        entries_df = dirs_df.mapInArrow(
            list_entries, "name string, is_file boolean, size bigint"
        )
        entries_df, (n_dirs, level_cost) = materialize_with_aggregate(
            entries_df, totals_expr
        )
        file_dfs.append(entries_df.filter("is_file").select("name"))
        total_cost += level_cost or 0
        if not n_dirs:
            return reduce(DataFrame.union, file_dfs), total_cost
        n_tasks = min(n_dirs, 2 * spark.sparkContext.defaultParallelism)
        dirs_df = entries_df.filter("NOT is_file").select("name").repartition(n_tasks)


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )
