"""Test bounds on memory usage, shuffle volume and driver result size, which limit how far an archive can scale."""

import re
import tracemalloc
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pytest

from nightsky.functions.pixels import make_median_stacker
from nightsky.operators import distortion, extraction, search, stacks
from nightsky.operators.cutouts import extract_cutouts
from nightsky.plans import cleanup, images, publish
from nightsky.plans.scope import Scope
from nightsky.session import PIXEL_BATCH_BYTES, pixel_batches
from nightsky.sources.catalog import Catalog
from nightsky.sources.fits import read_cutout_files, write_cutout_files
from nightsky.sources.small_files import read_small_files
from tests.compare import to_sorted_tuples
from tests.rows import (
    MIDNIGHT_JD,
    as_array,
    image,
    append_table_files,
    make_point_source,
    create_df,
    split_into_tiles,
)


def make_noise_images(n_images, side=15):
    return (
        np.random.default_rng(3).integers(90, 110, (n_images, side, side)).astype(float)
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_stacking_spans_arrow_batches_with_one_python_worker_per_task(
    spark, capsys, batch_rows
):
    session = spark.newSession()
    pixel_arrays = make_noise_images(40)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    objids = [None, 1, 1, 1, 2, 1, 3, 1] * 5
    cutouts_df = create_df(
        session, "cutouts", [image(pixels) for pixels in pixel_arrays]
    )
    stacks_df = stacks.build_nightly_stacks(
        cutouts_df,
        create_df(session, "detections", [{"objid": objid} for objid in objids]),
    )
    stacks_df.explain()
    assert (
        len(
            re.findall(
                "ArrowEvalPython|MapInArrow|collect_list", capsys.readouterr().out
            )
        )
        == 1
    )
    rows = stacks_df.collect()
    signal = pixel_arrays - np.median(pixel_arrays, axis=(1, 2), keepdims=True)
    assert len(rows) == 4
    for row in rows:
        assert row.members == [
            n for n, objid in enumerate(objids, 1) if objid == row.objid
        ]
        expected = np.median(signal[np.array(row.members) - 1], axis=0)
        np.testing.assert_allclose(as_array(row.pixels), expected, atol=1e-9)


def test_batch_limit_persists_across_overlapping_contexts_and_respects_session_config(
    spark,
):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with ExitStack() as outer_context:
        outer_context.enter_context(pixel_batches(session))
        with pixel_batches(session):
            outer_context.close()
            assert session.conf.get(config_key) == str(PIXEL_BATCH_BYTES)
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, "1000")
    with pixel_batches(session):
        assert session.conf.get(config_key) == "1000"
    assert session.conf.get(config_key) == "1000"


def session_without_broadcast_joins(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_single_field_inputs(spark):
    """Return ephemerides for 100 stationary targets and 30 nightly exposures of the first target."""
    samples = [
        {"objid": n, "jd": MIDNIGHT_JD + day, "ra_deg": 10.0 + 3 * n}
        for n in range(100)
        for day in (0, 31)
    ]
    exposures = [{"obsjd": MIDNIGHT_JD + day + 0.25} for day in range(30)]
    return create_df(spark, "ephemerides", samples), create_df(
        spark, "exposures", exposures
    )


def test_paths_across_unobserved_sky_are_not_shuffled(spark, activity):
    with activity() as metrics:
        matches_df = search.footprint_matches(
            *make_single_field_inputs(session_without_broadcast_joins(spark))
        )
        assert to_sorted_tuples(matches_df, "objid", "expid") == [
            (0, expid) for expid in range(1, 31)
        ]
    assert metrics.rows_shuffled < 100 * 30 / 2


def test_detection_details_lookup_does_not_shuffle_archive(spark, activity, tmp_path):
    catalog = Catalog(session_without_broadcast_joins(spark), str(tmp_path / "catalog"))
    catalog.attach(
        append_table_files(tmp_path, detections=[{}] * 1000, photometry=[{}] * 1000),
        "detections",
        "photometry",
    )
    selected_df = create_df(
        catalog.spark, "detections", [{"foundid": 998}, {"foundid": 1000}]
    )
    with activity() as metrics:
        assert to_sorted_tuples(
            publish.get_detection_details(catalog, selected_df), "foundid", "mag_err"
        ) == [(998, 0.1), (1000, 0.1)]
    assert metrics.rows_shuffled < 100


@pytest.mark.parametrize("stage", [images.project, images.stack])
def test_aligned_images_are_stored_without_being_shuffled(
    catalog, activity, tmp_path, stage
):
    detections = [
        {"objid": n, "nightid": n % 2, "sun_pa_deg": 33.0} for n in range(300)
    ]
    catalog.attach(
        append_table_files(
            tmp_path,
            detections=detections,
            cutouts=list(map(image, make_noise_images(300))),
        ),
        "detections",
        "cutouts",
    )
    with activity() as metrics:
        stored_df = stage(catalog, force=True)
    n_images, n_pixels = stored_df.selectExpr(
        "count(*)", "sum(size(array_compact(pixels)))"
    ).first()
    assert n_images == 300
    assert metrics.bytes_shuffled < 8 * n_pixels


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    write_cutout_files(
        create_df(spark, "cutouts", [image(np.ones((2, 2)))] * 100 * n_cores),
        str(tmp_path),
    )
    files_df = (
        read_cutout_files(spark, str(tmp_path))
        .filter("reason IS NULL")
        .selectExpr("spark_partition_id() AS task")
    )
    partition_ids = to_sorted_tuples(files_df)
    assert len(partition_ids) == 100 * n_cores
    assert len(set(partition_ids)) <= n_cores


@pytest.mark.parametrize("part", ["", "a b%20", "*/deep", "top.fits", "bare"])
def test_read_small_files_matches_spark_binary_file_reader(spark, tmp_path, part):
    names = [
        "top.fits",
        "a b%20/1.fits",
        "a b%20/deep/2.fits",
        "_k=1/3.fits",
        "_temporary/4.fits",
        ".5.fits",
    ]
    # Use placeholder contents: each file contains its own name.
    for name in [*names, "bare/notes.txt"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(name.encode())
    (tmp_path / "empty.fits").touch()
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.fits", recursiveFileLookup="true"
    )
    path = str(tmp_path / part)
    assert to_sorted_tuples(read_small_files(spark, path, ".fits")) == to_sorted_tuples(
        reader.load(path), "path", "content"
    )


def test_task_result_size_does_not_grow_with_file_count(spark, activity, tmp_path):
    result_sizes = []
    for n_files in (200, 3000):
        cutouts = [
            {"nightid": n % 40, **image(np.ones((2, 2)))} for n in range(n_files)
        ]
        write_cutout_files(
            create_df(spark, "cutouts", cutouts), str(tmp_path / str(n_files))
        )
        with activity() as metrics:
            assert (
                read_cutout_files(spark, str(tmp_path / str(n_files)))
                .filter("reason IS NULL")
                .count()
                == n_files
            )
        result_sizes.append(metrics.result_bytes)
    assert result_sizes[1] < 1.5 * result_sizes[0]


def test_preview_rebuild_limits_arrow_batch_size(catalog, activity, tmp_path):
    catalog.attach(
        append_table_files(
            tmp_path, detections=[{}], cutouts=[image(make_point_source(1000))]
        ),
        "detections",
        "cutouts",
    )
    with activity() as metrics:
        assert to_sorted_tuples(images.rebuild_previews(catalog), "levels") == [
            ([0] * 12 + [255] + [0] * 12,)
        ]
    assert metrics.python_batch_bytes == {PIXEL_BATCH_BYTES}


def test_source_extraction_limits_arrow_batch_size(spark, activity):
    exposure = make_noise_images(1, 32)[0]
    exposure[14:17, 14:17] = 900
    tiles_df = create_df(spark, "image_tiles", split_into_tiles(1, exposure))
    detections_df = create_df(spark, "detections", [{}])
    with activity() as metrics:
        assert to_sorted_tuples(
            extraction.build_source_catalog(tiles_df, detections_df),
            "n_pixels",
            "foundid",
        ) == [(9, 1)]
    assert metrics.python_batch_bytes == {PIXEL_BATCH_BYTES}


def test_one_stretched_image_does_not_inflate_batch_memory():
    y, x = np.indices((16, 16), float)[:, None].repeat(128, axis=1)
    x[5] *= 60
    tracemalloc.start()
    try:
        sums = distortion._integrate_over_mesh(np.ones((2, 128, 17, 17)), x, y)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(np.delete(sums, 5, axis=1), 1)
    np.testing.assert_allclose(sums[:, 5], 60)
    assert peak_bytes < 40 << 20


def test_storing_cutouts_in_non_empty_catalog_shuffles_them_once(
    spark, activity, tmp_path
):
    catalog = Catalog(session_without_broadcast_joins(spark), str(tmp_path / "catalog"))
    catalog.attach(
        append_table_files(
            tmp_path, cutouts=[{"foundid": 999, **image(make_point_source(1))}]
        ),
        "cutouts",
    )
    with activity() as metrics:
        stored_df = images.store_cutouts(
            catalog,
            create_df(
                catalog.spark, "cutouts", list(map(image, make_noise_images(200)))
            ),
        )
    assert stored_df.count() == 200
    # The new cutout IDs are also shuffled twice, for comparison with the stored IDs.
    assert metrics.rows_shuffled < 3.5 * 200


def test_error_boxes_on_unobserved_sky_are_not_shuffled(spark, activity):
    ephemerides_df, exposures_df = make_single_field_inputs(
        session_without_broadcast_joins(spark)
    )
    uncertain_df = ephemerides_df.withColumns(
        {"ra_deg": ephemerides_df.ra_deg + 0.2, "ra3sig": ephemerides_df.ra3sig * 900}
    )
    with activity() as metrics:
        matches_df = search.error_box_matches(uncertain_df, exposures_df)
        assert to_sorted_tuples(matches_df, "objid", "expid", "on_image") == [
            (0, expid, False) for expid in range(1, 31)
        ]
    assert metrics.rows_shuffled < 100 * 30 / 2


def test_tiles_outside_cutouts_are_not_shuffled(spark, activity):
    session = session_without_broadcast_joins(spark)
    exposure = make_noise_images(1, 320)[0]
    tiles_df = create_df(session, "image_tiles", split_into_tiles(1, exposure))
    detections_df = create_df(session, "detections", [{}])
    with activity() as metrics:
        (cutout,) = extract_cutouts(detections_df, tiles_df).collect()
    np.testing.assert_array_equal(as_array(cutout.pixels), exposure[8:23, 8:23])
    assert metrics.rows_shuffled < 400 / 4


def test_deleting_target_detections_does_not_shuffle_archive(spark, activity, tmp_path):
    catalog = Catalog(spark.newSession(), str(tmp_path / "catalog"))
    # This threshold allows broadcasting the target list, but not the targets' detections.
    catalog.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    catalog.attach(
        append_table_files(
            tmp_path,
            detections=[{"objid": n % 3, "nightid": n % 2} for n in range(15_000)],
        ),
        "detections",
    )
    with activity() as metrics:
        cleanup.clean_detections(catalog, Scope([0]))
    remaining_counts_df = catalog.read("detections").groupBy("objid", "nightid").count()
    assert to_sorted_tuples(remaining_counts_df) == [
        (objid, nightid, 2500) for objid in (1, 2) for nightid in (0, 1)
    ]
    assert metrics.rows_shuffled < 100


def test_delete_compacts_small_files_in_partition(spark, catalog):
    for foundid in range(1, 4):
        catalog.append(
            "detections", create_df(spark, "detections", [{"foundid": foundid}])
        )
    catalog.delete("detections", spark.range(1, 2).toDF("foundid"))
    assert to_sorted_tuples(catalog.read("detections"), "foundid") == [(2,), (3,)]
    assert len(catalog.read("detections").inputFiles()) == 1


def test_snapshot_shuffles_detections_and_photometry_once(spark, activity, tmp_path):
    catalog = Catalog(session_without_broadcast_joins(spark), str(tmp_path))
    catalog.append(
        "detections",
        create_df(
            catalog.spark, "detections", [{"nightid": n % 2} for n in range(1, 501)]
        ),
    )
    photometry_df = create_df(
        catalog.spark,
        "photometry",
        [{"foundid": n, "mag": float(n)} for n in range(2, 502)],
    )
    catalog.append(
        "photometry", photometry_df.withColumn("nightid", photometry_df.foundid % 2)
    )
    with activity() as metrics:
        publish.publish_snapshot(catalog)
    published = to_sorted_tuples(
        catalog.site.read("snapshot"), "foundid", "nightid", "mag"
    )
    assert published == [(n, n % 2, n if n > 1 else None) for n in range(1, 501)]
    assert metrics.rows_shuffled <= 500 + 500


def test_deep_stack_releases_input_cutouts_after_alignment():
    cutout = {
        "target_x": 75.0,
        "target_y": 75.0,
        **image(make_point_source(1000, side=151)),
    }
    member = {
        "side": 15,
        "foundid": 1,
        "sun_pa_deg": 270.0,
        "scale": 1.0,
        "cutout": cutout,
    }
    batch = pa.RecordBatch.from_pylist([member] * 4)
    allocated_bytes = []

    def generate_batches():
        for _ in range(50):
            yield pa.ipc.read_record_batch(batch.serialize(), batch.schema)
            allocated_bytes.append(pa.total_allocated_bytes())

    (stack,) = pa.Table.from_batches(
        make_median_stacker(["side"])(generate_batches())
    ).to_pylist()
    assert len(stack["members"]) == 200
    np.testing.assert_allclose(
        as_array(stack["pixels"]), make_point_source(1000, sky=0.0), atol=1e-9
    )
    assert allocated_bytes[-1] - allocated_bytes[0] < 2 * batch.nbytes
