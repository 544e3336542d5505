"""Apply a stream's micro-batches to a catalog with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightsky.sources.catalog import Catalog
from nightsky.sources.scratch import materialize, temporary_tables


def start_stream(
    stream_df: DataFrame,
    catalog: Catalog,
    name: str,
    process_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
    interval: str | None = None,
    publish: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch.

    The query triggers every `interval` if given; otherwise it processes the available input and stops.
    A batch's changes and its ID are committed atomically, so a batch that is replayed after a
    restart is skipped. `publish` is called after the commit, even for a replayed batch.
    No stream sets a watermark, because late-arriving nights must be processed rather than dropped.
    """
    last_batch_key = f"last_batch_of_{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            # Stateful operators must run exactly once per batch, even if the batch is then skipped.
            materialized_df = materialize(batch_df, catalog.spark)
            catalog.refresh()
            if batch_id > catalog.properties.get(last_batch_key, -1):
                with catalog.transaction():
                    process_batch(materialized_df)
                    catalog.properties[last_batch_key] = batch_id
            publish()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (catalog.folder / "_streams" / name).path)
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
