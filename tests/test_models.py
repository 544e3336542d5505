"""Tests for the ML jobs: holdout accuracy, temporal data leakage and insufficient training data."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from nightsky.functions.dates import midnight_jd
from nightsky.queries import learned
from tests.brute_force import roc_auc
from tests.compare import assert_same_rows, to_dicts, run_sql, to_sorted_tuples
from tests.rows import MIDNIGHT_JD, image, append_table_files

CUTOFF_JD = midnight_jd("2019-12-10")


def copy_tables_with_cutoff(data_dir, output_dir, filtered_table, cutoff_date):
    """Copy the tables, dropping the rows of `filtered_table` for detections on or after `cutoff_date`."""
    sql = f"FROM {filtered_table} ANTI JOIN (FROM detections WHERE obsjd >= {midnight_jd(cutoff_date)}) USING (foundid)"
    for table in {"objects", "detections", "photometry", "vettings"} - {filtered_table}:
        source = Path(data_dir) / f"{table}.parquet"
        (shutil.copytree if source.is_dir() else shutil.copy)(
            source, output_dir / source.name
        )
    pq.write_table(run_sql(data_dir, sql), output_dir / f"{filtered_table}.parquet")
    return str(output_dir)


def compute_holdout_auc(scored_rows):
    labelled_rows = [row for row in scored_rows if row["label"] is not None]
    assert all(0 <= row["p_real"] <= 1 for row in scored_rows)
    return roc_auc(
        [row["label"] for row in labelled_rows],
        [row["p_real"] for row in labelled_rows],
    )


def test_outburst_model_meets_auc_threshold_without_label_leakage(
    spark, data_dir, tmp_path
):
    scored_df = learned.outburst_vetting_model(spark, data_dir)
    assert compute_holdout_auc(to_dicts(scored_df)) >= 0.85

    cutoff_dir = copy_tables_with_cutoff(data_dir, tmp_path, "vettings", "2019-11-15")
    assert_same_rows(
        learned.outburst_vetting_model(spark, cutoff_dir).drop("label"),
        scored_df.drop("label"),
    )


def test_cutout_model_separates_clean_from_empty_blended_and_streaked_images(
    spark, tmp_path
):
    rng = np.random.default_rng(10)
    ys, xs = np.indices((15, 15))

    def make_star(x, y):
        return rng.uniform(40, 400) * np.exp(-((xs - x) ** 2 + (ys - y) ** 2) / 2)

    bogus_factories = [
        lambda: 0,
        lambda: make_star(7, 7) + make_star(10, 6),
        lambda: make_star(7, 7) + 200 * (xs == 9),
    ]
    image_factories = [lambda: make_star(7, 7)] * 3 + bogus_factories
    pixel_arrays = [
        image_factories[n % 6]() + rng.normal(100, 3, (15, 15)) for n in range(480)
    ]
    edge_cases = [
        image(np.full((15, 15), np.nan)),
        image(np.ones((1, 1))),
        {"target_x": 99.0, **image(pixel_arrays[0])},
    ]
    input_dir = append_table_files(
        tmp_path,
        cutouts=[image(pixels) for pixels in pixel_arrays]
        + edge_cases
        + [{"pixels": None}],
        detections=[{}] * 240 + [{"obsjd": CUTOFF_JD}] * 244,
        vettings=[
            {"topic": "cutout", "verdict": " REAL" if n % 6 < 3 else "bogus "}
            for n in range(480)
        ],
    )
    scored_rows = to_dicts(learned.cutout_quality_model(spark, input_dir))
    assert len(scored_rows) == 243 and compute_holdout_auc(scored_rows) >= 0.95


def test_single_class_training_predicts_half_and_tied_verdicts_are_unlabelled(
    spark, tmp_path
):
    verdicts = [
        (1, "real"),
        (2, "real"),
        (2, "bogus"),
        (2, "unsure"),
        (3, "bogus"),
        (3, None),
    ]
    input_dir = append_table_files(
        tmp_path,
        objects=[],
        detections=[
            {},
            {"obsjd": CUTOFF_JD, "vmag": None, "ra3sig": None},
            {"obsjd": CUTOFF_JD},
        ],
        photometry=[{"ostat": 3.0, "mag_err": None}] * 3,
        vettings=[
            {"foundid": foundid, "topic": "outburst", "verdict": verdict}
            for foundid, verdict in verdicts
        ],
    )
    assert to_sorted_tuples(learned.outburst_vetting_model(spark, input_dir)) == [
        (2, 1, None, 0.5),
        (3, 1, 0, 0.5),
    ]


def test_forecast_beats_ephemeris_baseline_without_photometry_leakage(
    spark, data_dir, tmp_path
):
    forecast_rows = to_dicts(learned.magnitude_forecast(spark, data_dir))
    valid_photometry_sql = "SELECT foundid, mag FROM photometry WHERE mag IS NOT NULL AND mag_err > 0 AND mag_err <= 0.2"
    measured_mags = {
        row["foundid"]: row["mag"]
        for row in to_dicts(run_sql(data_dir, valid_photometry_sql))
    }
    eval_rows = [row for row in forecast_rows if row["foundid"] in measured_mags]

    def median_absolute_error(column):
        return np.median(
            [abs(row[column] - measured_mags[row["foundid"]]) for row in eval_rows]
        )

    assert median_absolute_error("predicted_mag") <= 0.4 * median_absolute_error("vmag")

    cutoff_dir = copy_tables_with_cutoff(data_dir, tmp_path, "photometry", "2019-12-01")
    assert_same_rows(learned.magnitude_forecast(spark, cutoff_dir), forecast_rows)


def test_no_training_data_falls_back_to_ephemeris_and_assigns_no_families(
    spark, tmp_path
):
    detections = [{"obsjd": CUTOFF_JD}, {"obsjd": CUTOFF_JD, "vmag": 99.0}]
    input_dir = append_table_files(
        tmp_path,
        objects=[{"objid": 2}],
        detections=detections,
        photometry=[{"mag": 10.0}],
    )
    assert to_sorted_tuples(learned.magnitude_forecast(spark, input_dir)) == [
        (1, 1, "r", 18, 18)
    ]
    families_df = learned.lightcurve_families(spark, input_dir).select(
        "objid", "n_dates", "family", "behaves_like_comet"
    )
    assert to_sorted_tuples(families_df) == [(1, 1, None, False), (2, 0, None, False)]


@pytest.mark.parametrize("n_objects", [1, 120])
def test_asteroid_with_comet_like_brightening_is_flagged(spark, tmp_path, n_objects):
    rng = np.random.default_rng(11)
    observations = [
        (objid, day) for objid in range(n_objects) for day in range(0, 60, 4)
    ]
    input_dir = append_table_files(
        tmp_path,
        objects=[
            {"objid": objid, "desg": f"{objid}P" if objid < 50 else str(objid)}
            for objid in range(n_objects)
        ],
        detections=[
            {"objid": objid, "obsjd": MIDNIGHT_JD + day} for objid, day in observations
        ],
        photometry=[
            {"mag": 18 - 0.02 * day * (objid <= 50) + rng.normal(0, 0.03)}
            for objid, day in observations
        ],
    )
    families_df = learned.lightcurve_families(spark, input_dir)
    assert families_df.dropna().count() == n_objects
    assert (
        to_sorted_tuples(families_df.filter("behaves_like_comet"), "objid")
        == [(50,)][: n_objects - 1]
    )


def test_injected_active_asteroids_rank_above_noisy_inactive_asteroids(spark, tmp_path):
    rng = np.random.default_rng(12)
    # 80% of the comets and 10 of the 200 asteroids have a linear magnitude trend. Each object also has its own noise level.
    is_active = [objid % 5 > 0 if objid < 100 else objid < 110 for objid in range(300)]
    slopes = rng.uniform(0.01, 0.03, 300) * rng.choice([-1, 1], 300)
    noise_std = rng.uniform(0.02, 0.2, 300)
    observations = [(objid, day) for objid in range(300) for day in range(0, 60, 4)]
    input_dir = append_table_files(
        tmp_path,
        objects=[
            {"objid": objid, "desg": f"{objid}P" if objid < 100 else str(objid)}
            for objid in range(300)
        ],
        detections=[
            {"objid": objid, "obsjd": MIDNIGHT_JD + day} for objid, day in observations
        ],
        photometry=[
            {
                "mag": rng.normal(
                    18 + is_active[objid] * slopes[objid] * day, noise_std[objid]
                )
            }
            for objid, day in observations
        ],
    )
    asteroids_df = (
        learned.lightcurve_families(spark, input_dir)
        .filter("NOT is_comet")
        .sort("comet_score", ascending=False)
    )
    ranked_rows = asteroids_df.collect()
    assert sum(is_active[row.objid] for row in ranked_rows[:10]) >= 9
    assert (
        np.mean([is_active[row.objid] for row in ranked_rows if row.behaves_like_comet])
        >= 0.9
    )
