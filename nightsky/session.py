"""SparkSession configuration and concurrent submission of independent Spark jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single session does not need an isolated class loader, which slows compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # One daily run generates several hundred classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # No stream drops late rows, so state grows without bound and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

LOCAL_DEFAULTS = {
    # In local mode, task overhead is low and listing directories on the driver is cheap.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "8192",
}

PIXEL_BATCH_BYTES = 2 << 20

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_batch_limit_ref_counts: Counter[SparkSession] = Counter()
_batch_limit_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply defaults for any unset performance settings. They do not affect query results."""
    defaults = dict(RUNTIME_DEFAULTS)
    if is_local(spark):
        defaults |= LOCAL_DEFAULTS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for the jobs. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("nightsky").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


@contextmanager
def pixel_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to `PIXEL_BATCH_BYTES`, unless the session sets its own limit.

    A Python worker needs many times the size of an image batch in memory, and retains it between tasks.
    The limit is reference-counted so that contexts can overlap across threads; the last to exit unsets it.
    """
    with _batch_limit_lock:
        manages_limit = (
            _batch_limit_ref_counts[spark] > 0
            or spark.conf.get(_BATCH_BYTES_KEY, None) is None
        )
        if manages_limit:
            spark.conf.set(_BATCH_BYTES_KEY, PIXEL_BATCH_BYTES)
            _batch_limit_ref_counts[spark] += 1
    try:
        yield
    finally:
        if manages_limit:
            with _batch_limit_lock:
                _batch_limit_ref_counts[spark] -= 1
                if not _batch_limit_ref_counts[spark]:
                    del _batch_limit_ref_counts[spark]
                    spark.conf.unset(_BATCH_BYTES_KEY)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        # Wrap each step separately so it gets its own copy of the job group and other local properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
