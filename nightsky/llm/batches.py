"""Helpers that limit the memory usage of Python workers processing text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at about `SLICE_BYTES`, unless the session already sets a limit.

    The JVM and the Python worker each hold several off-heap copies of a batch.
    """
    is_unset = spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None
    if is_unset:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES * 15 // 16)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_MAX_BATCH_BYTES_KEY)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous slices of about `max_bytes` each to limit memory usage. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    slice_starts = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1))
    for start, stop in pairwise([*slice_starts.tolist(), len(texts)]):
        yield slice(start, stop)
    # Python workers are reused across tasks, so the Arrow pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable, vocabulary: object
) -> Callable:
    """Broadcast a vocabulary and return a getter for `factory(vocabulary)`, cached per Python worker across tasks."""
    broadcast_cache = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_or_build():
        if "built" not in broadcast_cache.value:
            broadcast_cache.value["built"] = factory(
                broadcast_cache.value["vocabulary"]
            )
        return broadcast_cache.value["built"]

    return get_or_build
