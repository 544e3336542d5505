"""Test that streaming results are unaffected by late data, micro-batch boundaries and restarts."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from nightsky.plans.publish import get_detection_details
from nightsky.queries.sql import load_sql
from nightsky.sources.tables import read_table, stream_table
from nightsky.streaming import detections, pointings
from nightsky.streaming.changes import read_current, upsert_current
from nightsky.streaming.runner import start_stream
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.observatory import corrupt_files, pixels, make_pointing_message
from tests.rows import MIDNIGHT_JD, append_table_files, create_df


def read_serving_table(catalog, name):
    if name == "observing_runs":
        return detections.read_runs(catalog)
    return (
        read_current(catalog, name)
        if name in ("target_status", "open_runs")
        else catalog.read_plain(name)
    )


def stream_one_file_per_batch(spark, data_dir, name):
    return stream_table(spark, str(data_dir), name, files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "history", "output", "expected"),
    [
        (detections.observing_runs, "closed_runs/*/*", "open_runs", [(1, 2)]),
        (detections.ephemeris_updates, "uncertainty_track/*", "update_flags", [(3, 2)]),
    ],
)
def test_in_order_batch_does_not_read_history(
    spark, catalog, tmp_path, job, history, output, expected
):
    high_uncertainty = {"ra3sig": 9.0, "dec3sig": 9.0}
    append_table_files(
        tmp_path,
        detections=[
            {"obsjd": MIDNIGHT_JD - 50, **high_uncertainty},
            {"obsjd": MIDNIGHT_JD, **high_uncertainty},
        ],
    )
    job(
        catalog, stream_one_file_per_batch(spark, tmp_path, "detections")
    ).awaitTermination()
    corrupt_files(catalog, history)
    append_table_files(tmp_path, detections=[{"foundid": 3, "obsjd": MIDNIGHT_JD + 1}])
    job(
        catalog, stream_one_file_per_batch(spark, tmp_path, "detections")
    ).awaitTermination()
    columns = (
        ("objid", "n_detections")
        if output == "open_runs"
        else ("foundid", "last_foundid")
    )
    assert to_sorted_tuples(read_serving_table(catalog, output), *columns) == expected


def test_upsert_periodically_compacts_superseded_rows(spark, catalog):
    for foundid, objid in enumerate([1, 2, 1, 1, 1, 3]):
        upsert_current(
            catalog,
            "track_ends",
            create_df(spark, "detections", [{"foundid": foundid, "objid": objid}]),
            3,
        )
    assert to_sorted_tuples(
        read_current(catalog, "track_ends"), "objid", "foundid"
    ) == [(1, 4), (2, 1), (3, 5)]
    assert catalog.read("track_ends").count() == 3


def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    spark, catalog, tmp_path
):
    def run_stream(process_batch):
        start_stream(
            stream_one_file_per_batch(spark, tmp_path, "detections"),
            catalog,
            "copy",
            process_batch,
        ).awaitTermination()

    def append_batch(batch_df):
        catalog.append("detections", batch_df)

    append_table_files(tmp_path, detections=[{"foundid": 1}])
    with pytest.raises(StreamingQueryException):
        run_stream(lambda batch_df: (append_batch(batch_df), 1 / 0))
    run_stream(append_batch)

    # Delete the checkpoint's commit log so that Spark replays the batch.
    for commit_file in (
        tmp_path / "catalog" / "_streams" / "copy" / "commits"
    ).iterdir():
        commit_file.unlink()
    append_table_files(tmp_path, detections=[{"foundid": 2}])
    run_stream(append_batch)
    assert to_sorted_tuples(catalog.read("detections"), "foundid") == [(1,), (2,)]


def test_streaming_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_one_file_per_batch(spark, tmp_path, "detections")


def test_pointing_corrections_update_nightly_exposure_counts(spark, catalog, tmp_path):
    append_table_files(
        tmp_path,
        pointing_feed=[
            make_pointing_message(1, 1, 0),
            make_pointing_message(5, 2, 1, minutes_late=9, zeropoint=""),
            make_pointing_message(3, 3, 1),
        ],
    )
    append_table_files(
        tmp_path,
        pointing_feed=[
            make_pointing_message(4, 1, 1, band="G"),
            make_pointing_message(2, 2, 5),
            make_pointing_message(3, 3, 1),
            make_pointing_message(6, 3, 1, side_px=0),
        ],
    )
    pointings.ingest_pointings(
        catalog, stream_one_file_per_batch(spark, tmp_path, "pointing_feed")
    ).awaitTermination()
    expected = run_sql(str(tmp_path), load_sql("stream_exposure_ingest"))
    assert_same_rows(catalog.read_plain("exposure_counts"), expected)
    assert to_sorted_tuples(catalog.read("pointing_quarantine"), "msgid") == [(6,)]
    assert to_sorted_tuples(catalog.read("nights"), "exposures") == [(3,)]
