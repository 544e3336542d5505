"""Compare iterative and approximate queries with exact brute-force implementations on the full tables."""

import numpy as np
import pytest

from nightsky.queries import brightness, images, report, sky
from nightsky.queries.sql import load_sql
from tests import brute_force
from tests.compare import assert_same_rows, to_dicts, run_sql
from tests.rows import as_array


def test_exposure_background(spark, data_dir):
    pixels_sql = """
        SELECT expid, flatten(list(pixels)) AS pooled
        FROM (SELECT DISTINCT * FROM image_tiles WHERE len(pixels) = width * height)
        GROUP BY expid HAVING list_count(pooled) > 0
    """
    expected = [
        {
            "expid": row["expid"],
            **brute_force.estimate_background(as_array(row["pooled"], 1)),
        }
        for row in to_dicts(run_sql(data_dir, pixels_sql))
    ]
    assert_same_rows(images.exposure_background(spark, data_dir), expected)


@pytest.fixture(scope="module")
def exposures(data_dir):
    tiles_sql = "SELECT expid, list(t) AS tiles FROM image_tiles AS t WHERE len(pixels) = width * height GROUP BY expid"
    return {
        row["expid"]: brute_force.assemble_exposure(row["tiles"])
        for row in to_dicts(run_sql(data_dir, tiles_sql))
    }


def test_source_catalog(spark, data_dir, exposures):
    detections_sql = "SELECT expid, list(d) AS found FROM detections AS d SEMI JOIN image_tiles USING (expid) GROUP BY expid"
    detections_by_expid = {
        row["expid"]: row["found"]
        for row in to_dicts(run_sql(data_dir, detections_sql))
    }
    expected = [
        {"expid": expid, **source}
        for expid, pixels in exposures.items()
        if not np.isnan(pixels).all()
        for source in brute_force.find_sources(
            pixels, detections_by_expid.get(expid, [])
        )
    ]
    assert_same_rows(images.source_catalog(spark, data_dir), expected)


def test_rotation_periods(spark, data_dir):
    lightcurves_sql = f"""
        WITH good AS ({load_sql("good_measurements")})
        SELECT objid, count(*) AS n_points, [list(obsjd), list(change), list(mag_err)] AS curve
        FROM (SELECT *, h - median(h) OVER (PARTITION BY objid, band) AS change FROM good)
        WHERE round(abs(change), 6) <= 0.5 GROUP BY objid HAVING count(*) >= 20 AND count(DISTINCT nightid) >= 5
    """
    expected = [
        brute_force.find_best_frequency(*row.pop("curve")) | row
        for row in to_dicts(run_sql(data_dir, lightcurves_sql))
    ]
    assert_same_rows(brightness.rotation_periods(spark, data_dir), expected)


def test_quiescent_trend(spark, data_dir):
    series_sql = f"""
        SELECT objid, band, list(obsjd) AS times, list(h) AS h FROM ({load_sql("good_measurements")})
        WHERE h IS NOT NULL GROUP BY ALL HAVING count(*) >= 8 AND count(DISTINCT nightid) >= 3
    """
    expected = []
    for row in to_dicts(run_sql(data_dir, series_sql)):
        fit = brute_force.clipped_line(
            np.array(row.pop("times")), np.array(row.pop("h")), 2.5, 0.05
        )
        row["mean_h"] = fit["mean"]
        expected.append(
            row | {name: fit[name] for name in ("n_points", "n_kept", "slope", "rms")}
        )
    assert_same_rows(brightness.quiescent_trend(spark, data_dir), expected)


def test_centroid_offsets(spark, data_dir):
    expected = []
    for row in to_dicts(run_sql(data_dir, load_sql("whole_cutouts"))):
        x, y = brute_force.compute_centroid(
            as_array(row["pixels"], row["width"]), row["target_x"], row["target_y"]
        )
        offset = float(np.hypot(x - row["target_x"], y - row["target_y"]))
        expected.append(
            {
                "foundid": row["foundid"],
                "centre_x": x,
                "centre_y": y,
                "offset_px": offset,
            }
        )
    assert_same_rows(images.centroid_offsets(spark, data_dir), expected)


def test_distortion_reproject_approximates_uncorrected_alignment(spark, data_dir):
    undistorted_df = images.distortion_reproject(spark, data_dir).filter("NOT is_raw")
    results = run_sql(data_dir, load_sql("cutout_reproject")), undistorted_df
    baseline, corrected = (
        {row["foundid"]: as_array(row["pixels"]) for row in to_dicts(result)}
        for result in results
    )
    assert set(corrected) == set(baseline)
    assert (
        np.nanmedian(
            [abs(corrected[foundid] / baseline[foundid] - 1) for foundid in baseline]
        )
        < 0.01
    )


def test_nightly_sky_area(spark, data_dir):
    footprints_sql = "SELECT nightid, list([ra_deg, dec_deg, half_deg]) AS footprints FROM exposures GROUP BY nightid"
    nights = to_dicts(run_sql(data_dir, footprints_sql))
    exact = {
        night["nightid"]: brute_force.union_area(night["footprints"], 60)
        for night in nights
    }
    estimated = {
        row["nightid"]: row["covered_area"]
        for row in to_dicts(sky.nightly_sky_area(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_rolling_distinct_targets(spark, data_dir):
    exact = {
        row["nightid"]: row
        for row in to_dicts(run_sql(data_dir, load_sql("exact_rolling_targets")))
    }
    estimated = to_dicts(report.rolling_distinct_targets(spark, data_dir))
    assert len(estimated) == len(exact)
    for row in estimated:
        expected = exact[row["nightid"]]
        assert row == expected | {
            name: pytest.approx(expected[name], rel=0.03, abs=1)
            for name in ("n_objects", "n_comets")
        }


def test_uncertainty_quantiles(spark, data_dir):
    uncertainties_sql = f"""
        SELECT nightid, is_comet IS TRUE AS comet, list_sort(list(sqrt(ra3sig * ra3sig + dec3sig * dec3sig))) AS sorted
        FROM detections LEFT JOIN ({load_sql("comet_classify")}) USING (objid)
        WHERE ra3sig + dec3sig IS NOT NULL GROUP BY ALL
    """
    exact = {
        (row["nightid"], row["comet"]): row["sorted"]
        for row in to_dicts(run_sql(data_dir, uncertainties_sql))
    }
    estimated = to_dicts(report.uncertainty_quantiles(spark, data_dir))
    assert len(estimated) == len(exact)
    for row in estimated:
        values = exact[row["nightid"], row["is_comet"]]
        assert row["n_detections"] == len(values)
        for percentile in (50, 90, 99):
            ranks = [
                rank
                for rank, value in enumerate(values, 1)
                if value == row[f"p{percentile}"]
            ]
            assert (
                min(abs(rank - percentile / 100 * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )
