import numpy as np
import pytest

from nightsky.operators import cutouts, distortion, extraction, stacks
from tests import brute_force
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.rows import as_array, image, make_point_source, create_df, split_into_tiles


def collect_pixels_by_id(df):
    return {row.foundid: as_array(row.pixels) for row in df.collect()}


def make_gaussian_source(x, y, side=15):
    ys, xs = np.indices((side, side))
    return 1000 * np.exp(-((xs - x) ** 2 + (ys - y) ** 2) / 2)


@pytest.mark.parametrize("side", [15, 61, 1])
def test_cutouts_span_tiles_and_fill_missing_pixels_with_null(spark, side):
    exposure = np.arange(40.0 * 37).reshape(40, 37)
    exposure[17, 3] = np.nan
    tiles = split_into_tiles(1, exposure)
    tiles[1]["pixels"].pop()
    del tiles[6]
    exposure[:16, 16:32] = exposure[32:, :16] = np.nan
    positions = [
        (7.0, 7.0),
        (15.5, 16.49),
        (-0.5, 0.0),
        (36.4, 39.0),
        (3.0, 30.0),
        (31.0, 23.0),
        (200.0, -9.0),
    ]
    detections = [{"expid": 1, "x": x, "y": y} for x, y in positions] + [
        {"expid": 2},
        {"expid": 3},
    ]
    tiles = create_df(spark, "image_tiles", tiles * 2 + [{"expid": 2, "pixels": None}])

    detections_df = create_df(spark, "detections", detections).selectExpr(
        "*", f"{side} AS side"
    )
    cutout_rows = (
        cutouts.extract_cutouts(detections_df, tiles).orderBy("foundid").collect()
    )

    padded = np.pad(exposure, 300, constant_values=np.nan)
    assert len(cutout_rows) == len(positions)
    for row, (x, y) in zip(cutout_rows, positions):
        left, bottom = (int(np.floor(value + 0.5)) - side // 2 for value in (x, y))
        assert (row.target_x, row.target_y) == pytest.approx((x - left, y - bottom))
        np.testing.assert_array_equal(
            as_array(row.pixels, side),
            padded[bottom + 300 :, left + 300 :][:side, :side],
        )


def test_alignment_rotates_sunward_direction_to_positive_x(spark):
    original = np.arange(225.0).reshape(15, 15)
    original[2, 3] = np.nan
    large_cutout = {"target_x": 10.3, "target_y": 9.8, **image(np.full((21, 23), 5.0))}
    cutouts_df = create_df(
        spark, "cutouts", [image(original)] * 4 + [large_cutout, {"pixels": [1.0]}]
    )
    detections_df = create_df(
        spark,
        "detections",
        [{"sun_pa_deg": angle} for angle in (270.0, 0.0, 90.0, None, 33.0, 0.0)],
    )
    aligned = collect_pixels_by_id(
        cutouts.sun_aligned_images(cutouts_df, detections_df)
    )
    assert set(aligned) == {1, 2, 3, 5}
    for foundid in (1, 2, 3):
        np.testing.assert_allclose(
            aligned[foundid], np.rot90(original, foundid - 1), atol=1e-9
        )
    np.testing.assert_allclose(aligned[5], 5)


def test_stack_scales_members_and_rejects_cosmic_ray(spark):
    with_cosmic_ray = make_point_source(1000, sky=50)
    with_cosmic_ray[2, 2] = 9999
    pixel_arrays = [
        with_cosmic_ray,
        make_point_source(10000),
        make_point_source(1000),
        make_point_source(7),
    ]
    detections_df = create_df(
        spark, "detections", [{}, {"zeropoint": 27.5}, {}, {"zeropoint": None}]
    )
    stacks_df = stacks.build_nightly_stacks(
        create_df(spark, "cutouts", [image(pixels) for pixels in pixel_arrays]),
        detections_df,
    )
    (row,) = stacks_df.collect()
    assert row.members == [1, 2, 3]
    np.testing.assert_allclose(
        as_array(row.pixels), make_point_source(1000, sky=0), atol=1e-9
    )
    assert (
        stacks.build_previews(stacks_df).first().levels == [0] * 12 + [255] + [0] * 12
    )


def test_flat_and_fully_masked_stacks_have_black_previews(spark):
    cutouts_df = create_df(
        spark,
        "cutouts",
        [image(make_point_source(0)), image(np.full((15, 15), np.nan))],
    )
    stacks_df = stacks.build_nightly_stacks(
        cutouts_df, create_df(spark, "detections", [{"objid": 1}, {"objid": 2}])
    )
    assert (
        to_sorted_tuples(stacks.build_previews(stacks_df), "levels")
        == [([0] * 25,)] * 2
    )


def test_deep_stack_combined_per_pixel_matches_unsplit_stack(spark):
    rng = np.random.default_rng(6)
    pixel_arrays = np.where(
        rng.random((160, 15, 15)) < 0.1, np.nan, rng.normal(100, 5, (160, 15, 15))
    )
    cutouts_df = create_df(spark, "cutouts", [image(pixels) for pixels in pixel_arrays])
    detections_df = create_df(
        spark,
        "detections",
        [{"objid": max(n - 150, 0) // 2, "sun_pa_deg": 40.0} for n in range(160)],
    )
    split_stacks_df = stacks.build_nightly_stacks(
        cutouts_df, detections_df, max_images=20, max_values=100
    )
    assert_same_rows(
        split_stacks_df, stacks.build_nightly_stacks(cutouts_df, detections_df)
    )


def test_centroids_handle_varying_image_sizes_and_blank_images(spark):
    pixel_arrays = [
        100 + make_gaussian_source(8.2, 6.1),
        make_gaussian_source(7.5, 8.5, 21)[:13],
        make_point_source(0),
        np.full((15, 15), np.nan),
    ]
    offsets_df = cutouts.centroid_offsets(
        create_df(
            spark,
            "cutouts",
            [image(pixels) for pixels in pixel_arrays] + [{"pixels": None}],
        )
    )
    centroids = [
        row[1:]
        for row in to_sorted_tuples(offsets_df, "foundid", "centre_x", "centre_y")
    ]
    expected = [
        brute_force.compute_centroid(pixels.astype(np.float32).astype(float), 7, 7)
        for pixels in pixel_arrays
    ]
    np.testing.assert_allclose(centroids, expected, atol=1e-9)
    np.testing.assert_allclose(
        centroids, [(8.2, 6.1), (7.5, 8.5), (7, 7), (7, 7)], atol=0.01
    )


def test_known_distortion_is_fitted_and_corrected_conserving_flux(spark):
    k1 = 4e-6
    k2 = 5e-10
    optical_axis = np.array([45.0, 50.0])
    rng = np.random.default_rng(7)
    distorted_xy = rng.uniform(3, 93, (300, 2))
    r2 = ((distorted_xy - optical_axis) ** 2).sum(axis=1, keepdims=True)
    true_xy = optical_axis + (distorted_xy - optical_axis) * (1 + k1 * r2 + k2 * r2**2)
    origins = np.rint(distorted_xy).astype(int) - 10
    pixel_arrays = [make_gaussian_source(x, y, 21) for x, y in distorted_xy - origins]
    # Every tenth target is blended with a star.
    blended_arrays = [
        pixels + make_gaussian_source(12, 11, 21) * (n % 10 == 0)
        for n, pixels in enumerate(pixel_arrays)
    ]
    raw_df, raw_blended_df = (
        create_df(
            spark,
            "raw_cutouts",
            [
                {"origin_x": x, "origin_y": y, **image(pixels)}
                for (x, y), pixels in zip(origins, arrays)
            ],
        )
        for arrays in (pixel_arrays, blended_arrays)
    )
    detection_rows = [
        {"expid": 1, "x": x, "y": y, "sun_pa_deg": rng.uniform(0, 360)}
        for x, y in true_xy
    ]
    detections_df = create_df(spark, "detections", detection_rows)
    exposure_cameras_df = create_df(
        spark, "exposure_cameras", [{"expid": 1, "cameraid": 5}] * 2
    )
    camera_rows = [
        {"cameraid": cameraid, "axis_x": 45.0, "axis_y": 50.0, "k1": 3e-6}
        for cameraid in (5, 6)
    ]
    cameras_df = distortion.fit_distortions(
        raw_blended_df,
        detections_df,
        exposure_cameras_df,
        create_df(spark, "cameras", camera_rows),
    )
    assert to_sorted_tuples(cameras_df, "n_targets", "k1", "k2") == [
        (0, 3e-6, 0),
        pytest.approx((300, k1, k2), rel=0.01),
    ]

    exposures_df = create_df(
        spark, "exposures", [{"side_px": 96, "half_deg": 0.27, "dec_deg": 60.0}]
    )
    empty_cutouts_df = create_df(spark, "cutouts", [])
    aligned = collect_pixels_by_id(
        distortion.undistorted_images(
            empty_cutouts_df,
            raw_df,
            detections_df,
            exposures_df,
            exposure_cameras_df,
            cameras_df,
        )
    )
    for foundid, pixels in enumerate(pixel_arrays, 1):
        assert np.nansum(aligned[foundid]) == pytest.approx(pixels.sum(), rel=1e-6)
        assert brute_force.compute_centroid(aligned[foundid], 7, 7) == pytest.approx(
            (7, 7), abs=0.03
        )


def test_flux_conserving_alignment_uses_local_north(spark):
    original = np.arange(225.0).reshape(15, 15)
    original[2, 3] = np.nan
    # The second target lies across the pole from its exposure's centre, so its local north points down.
    inputs = {
        "cutouts": [{"target_x": 8.0, "target_y": 8.0, **image(np.pad(original, 1))}]
        * 2,
        "raw_cutouts": [],
        "detections": [{"expid": 404}, {"expid": 1, "x": 15.5, "y": 30.0}],
        "exposures": [{"dec_deg": 89.99}],
        "exposure_cameras": [{"cameraid": 5}],
        "cameras": [{"cameraid": 5, "axis_x": 0.0, "axis_y": 0.0, "k1": 1e-4}],
    }
    aligned = collect_pixels_by_id(
        distortion.undistorted_images(
            *(create_df(spark, *name_and_rows) for name_and_rows in inputs.items())
        )
    )
    np.testing.assert_allclose(aligned[1], original, atol=1e-6)
    np.testing.assert_allclose(aligned[2][:9], np.rot90(original, 2)[:9], atol=0.02)


@pytest.mark.parametrize("patch_px", [512, 5])
def test_sources_are_merged_across_tile_and_patch_boundaries(spark, patch_px):
    rng = np.random.default_rng(12)
    exposure = rng.normal(100, 1, (70, 90)).astype(np.float32)
    # Add a diagonal streak, a U shape whose arms join far from their tips,
    # a two-pixel source below the minimum size, and a source with tied peak pixels.
    exposure[np.arange(40), 60 - np.arange(40)] += 500
    exposure[45:66, [3, 9]] = exposure[65, 3:9] = 900
    exposure[50, 50:52] = exposure[60:62, 79:81] = 700
    exposure[20, 40] = np.nan
    target_positions = [
        (1, 3.4, 44.5),
        (1, 9.0, 50.0),
        (2, 5.0, 65.0),
        (3, 50.0, 50.0),
        (4, 3.5, 45.0),
    ]
    detections = [
        {"foundid": n, "objid": objid, "expid": 1, "x": x, "y": y}
        for n, (objid, x, y) in enumerate(target_positions)
    ]
    tiles_df = create_df(
        spark,
        "image_tiles",
        split_into_tiles(1, exposure) * 2 + split_into_tiles(2, np.ones((9, 9))),
    )
    sources_df = extraction.build_source_catalog(
        tiles_df, create_df(spark, "detections", detections), patch_px=patch_px
    )
    expected = [
        {"expid": 1, **source}
        for source in brute_force.find_sources(exposure.astype(float), detections)
    ]
    assert sorted((row["n_pixels"], row["n_targets"]) for row in expected) == [
        (4, 0),
        (19, 0),
        (20, 0),
        (47, 2),
    ]
    assert_same_rows(sources_df, expected)
