"""Streaming jobs over pointing messages. All of their state is stored in the catalog."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from nightsky.operators.exposures import exposure_counts
from nightsky.operators.lookups import collect_night_ids, filter_by_nights
from nightsky.plans import cleanup, detect, ingest, publish, runs
from nightsky.sources.catalog import Catalog
from nightsky.streaming.runner import start_stream

DAILY_STREAM = "daily_stream"


def ingest_pointings(
    catalog: Catalog, pointings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `exposures`, `nights` and the per-night `exposure_counts`."""

    def process_batch(batch_df: DataFrame) -> None:
        changed_df = ingest.load_pointings(catalog, batch_df).filter("needs_write")
        # A correction can move an exposure to another night, so its previous night is recounted too.
        night_ids = collect_night_ids(
            changed_df, changed_df.selectExpr("old_nightid AS nightid").dropna()
        )
        catalog.replace(
            "exposure_counts",
            exposure_counts(filter_by_nights(catalog.read("exposures"), night_ids)),
            night_ids,
        )

    return start_stream(
        pointings, catalog, "exposure_counts", process_batch, interval=interval
    )


def daily_run(
    catalog: Catalog,
    pointings: DataFrame,
    read_tiles: Callable[[], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Run the daily job on each micro-batch of pointings, with the same result as a single run over all of them.

    When a correction arrives for an exposure that this job added, everything derived from the previous
    version is replaced. Tiles are re-read for each batch, since some or all of them may arrive after
    their pointing. A batch reads only the nights that it changes, plus two weeks on either side.
    """

    def process_batch(batch_df: DataFrame) -> None:
        loaded_df = ingest.load_pointings(catalog, batch_df, job=DAILY_STREAM)
        job_exposures_df = loaded_df.filter(
            (col("added_by") == DAILY_STREAM) & (col("outcome") != "kept")
        )
        corrected_df = job_exposures_df.filter("outcome = 'updated'")
        existing_df = filter_by_nights(
            catalog.read("detections"),
            collect_night_ids(corrected_df.selectExpr("old_nightid AS nightid")),
        )
        stale_df = existing_df.filter(col("found_by") == DAILY_STREAM).join(
            corrected_df, "expid", "left_semi"
        )
        cleanup.remove_detections(catalog, stale_df, products=True)
        detect.search(catalog, job=DAILY_STREAM, exposures=job_exposures_df)
        runs.finish_pending(catalog, read_tiles(), DAILY_STREAM, revise=True)

    refresh_site = partial(publish.refresh_site, catalog)
    return start_stream(
        pointings,
        catalog,
        DAILY_STREAM,
        process_batch,
        interval=interval,
        publish=refresh_site,
    )
