"""Small test cases with hand-computed expected results, independent of the SQL definitions."""

import datetime

import numpy as np
import pytest

from nightsky.operators import periods
from nightsky.queries import brightness, images, loading, report, sky
from tests import brute_force
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.observatory import pixels
from tests.rows import (
    DATE,
    MIDNIGHT_JD,
    image,
    append_table_files,
    make_point_source,
    make_ephemeris_response,
    create_df,
)


def date_at_offset(offset):
    return DATE + datetime.timedelta(days=offset)


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, **tables: to_sorted_tuples(
        query(spark, append_table_files(tmp_path, **tables))
    )


def test_catalog_audit_reports_each_violation(result):
    actual = result(
        loading.catalog_audit,
        objects=[
            {"objid": objid, "desg": desg}
            for objid, desg in enumerate(["1P", "1P", "1p", "", ""], 1)
        ],
        nights=[{}],
        exposures=[{}],
        detections=[
            {"vmag": None},
            {"expid": 1, "vmag": 40.0},
            {"objid": 9, "nightid": 9, "vmag": -29.9},
        ],
        photometry=[{}, {"foundid": 8}],
    )
    assert actual == [
        ("implausible_vmag", 2),
        *[("missing_designation", 4), ("missing_designation", 5)],
        *[("repeated_designation", 2), ("repeated_detection", 2)],
        *[
            ("unknown_detection", 8),
            ("unknown_exposure", 3),
            ("unknown_night", 3),
            ("unknown_object", 3),
        ],
    ]


def test_stack_is_fresh_only_when_members_match_exactly(result):
    stack_files = [
        ("exact", 1, 9),
        ("lacking", 2, 9),
        ("surplus", 4, 9),
        ("surplus", 404, 9),
        ("empty", 5, 0),
    ]
    actual = result(
        loading.stale_stacks,
        detections=[{"objid": objid} for objid in (1, 2, 2, 3, 4)]
        + [{"zeropoint": None}],
        cutouts=[image(make_point_source(1))] * 6,
        product_files=[
            {"kind": "stack", "file_path": path, "foundid": foundid, "size_bytes": size}
            for path, foundid, size in stack_files
        ],
    )
    assert actual == [
        (2, 1, "r", "stale", 2, 1),
        (3, 1, "r", "stale", 1, 0),
        (4, 1, "r", "missing", 1, 1),
    ]


def test_stack_difference_uses_14_day_lookback(result):
    counts_by_offset = {-15: 5000, -14: 100, -1: 300, 0: 1000}
    actual = result(
        images.stack_difference,
        nights=[
            {"nightid": offset, "night_date": date_at_offset(offset)}
            for offset in counts_by_offset
        ],
        detections=[{"nightid": offset} for offset in counts_by_offset],
        cutouts=[
            image(make_point_source(counts)) for counts in counts_by_offset.values()
        ],
    )
    expected = [(-14, 1, 100 - 5000), (-1, 2, 300 - 2550), (0, 2, 1000 - 200)]
    assert [
        (night, n, round(excess, 6)) for _, night, _, n, excess, _ in actual
    ] == expected


def test_coma_profile_computes_ring_flux_and_asymmetry(result):
    cutout = make_point_source(80)
    cutout[7, 8], cutout[6, 6] = 130, np.nan
    rings = [
        row[3:]
        for row in result(images.coma_profile, detections=[{}], cutouts=[image(cutout)])
    ]
    assert rings[:2] == [
        pytest.approx((0, 1, 80, 80, None)),
        pytest.approx((1, 7, 30 / 7, 110, 10)),
    ]
    assert [ring[1] for ring in rings] == [1, 7, 16, 20, 24, 40, 36]


def test_sky_cadence_counts_days_between_distinct_dates(result):
    visits = [
        {"obsjd": MIDNIGHT_JD + offset, "dec_deg": -0.5} for offset in (0, 0.9, 1, 5)
    ]
    assert result(sky.sky_cadence, exposures=[*visits, {"dec_deg": 90.0}]) == [
        (10, -1, "r", 4, 3, date_at_offset(0), date_at_offset(5), 2.5, 4),
        (10, 89, "r", 1, 1, date_at_offset(0), date_at_offset(0), None, None),
    ]


def test_sky_coverage_bins_celestial_pole_in_each_coordinate_frame(result):
    # The pole is at ecliptic (90, 66.6) and galactic (122.9, 27.1) degrees; the small offset avoids a cell boundary.
    pole = {"ra_deg": 181.0, "dec_deg": 89.9}
    assert result(
        sky.sky_coverage,
        nights=[],
        exposures=[pole],
        detections=[pole, pole, pole | {"objid": 2}],
    ) == [
        (1, "ecliptic", 18, 31, 1, 3, 2),
        (1, "equatorial", 36, 35, 1, 3, 2),
        (1, "galactic", 24, 23, 1, 3, 2),
    ]


def test_ephemeris_revision_shifts_only_detections_within_sample_range(result):
    actual = result(
        sky.ephemeris_revision_shift,
        objects=[{"desg": "1P"}],
        ephemeris_feed=[
            make_ephemeris_response(
                " 1P", [{"jd": MIDNIGHT_JD}, {"jd": MIDNIGHT_JD + 1}]
            ),
            make_ephemeris_response("new", [{"jd": MIDNIGHT_JD}]),
        ],
        detections=[
            {"dec_deg": 10 / 3600},
            {"ra_deg": 10 + 30 / 3600},
            {"obsjd": MIDNIGHT_JD + 1},
        ],
    )
    assert actual == [pytest.approx((1, 3, 2, 1, 20, 30))]


def test_target_summary_includes_objects_without_detections(result):
    actual = result(
        brightness.target_summary,
        objects=[{"desg": "1P"}, {"objid": 2}],
        detections=[
            {"nightid": night, "obsjd": MIDNIGHT_JD + night} for night in (1, 1, 0, 2)
        ],
        photometry=[
            {"mag": 17.0, "ostat": 3.0},
            {"mag": 18.0, "ostat": 9.0},
            {"mag": 16.0, "ostat": 2.9},
            {},
        ],
    )
    assert actual == [
        (1, "1P", 4, 3, MIDNIGHT_JD, MIDNIGHT_JD + 2, 3, 16, 18, 1),
        (2, None, 0, 0, None, None, 0, None, None, 0),
    ]


def test_perihelion_activity_floors_time_offset_into_bins(result):
    actual = result(
        brightness.perihelion_activity,
        objects=[{"desg": "1P"}, {"objid": 2, "desg": "433"}],
        detections=[
            {"tmtp": -30.0, "rh": 10.0},
            {"tmtp": -0.1},
            {},
            {"objid": 2},
            {"delta": 0.0},
        ],
        photometry=[{"mag": 20.0}] * 5,
    )
    assert actual == [(1, "r", -1, 2, 5.5, 17.5, 15), (1, "r", 0, 1, 1, 20, 20)]


def test_recovery_completeness_is_fraction_of_attempts(result):
    actual = result(
        brightness.recovery_completeness,
        detections=[
            {},
            {"vmag": 18.49},
            {},
            {},
            {},
            {"vmag": 18.5},
            {"ra3sig": 150.0, "dec3sig": 0.0},
        ],
        photometry=[
            {"mag": 18.0},
            {"mag": 18.0, "mag_err": 0.2},
            {"mag": 18.0, "mag_err": 0.21},
            {},
        ],
    )
    assert actual == [("r", 18, 5, 4, 2, 1, 0.5), ("r", 18.5, 1, 0, 0, 0, None)]


def test_recent_residuals_window_starts_13_days_before_latest_night(result):
    actual = result(
        brightness.prediction_residuals,
        nights=[{}],
        detections=[{"obsjd": MIDNIGHT_JD + offset} for offset in (-20, -13.01, -13)]
        + [{"vmag": 99.0}],
        photometry=[{"mag": mag} for mag in (19.0, 18.0, 16.0, 10.0)],
    )
    assert actual == [(1, "r", 2, 1, 0.5, -2, 2.5)]


def test_latest_night_comets_selects_by_date_and_excludes_non_comets(result):
    actual = result(
        report.latest_night_comets,
        objects=[{"desg": "1P"}, {"objid": 2, "desg": "433"}],
        nights=[{}, {"nightid": 2, "night_date": date_at_offset(-1)}],
        detections=[{}, {"ra3sig": None}, {"objid": 2}, {"nightid": 2}],
        photometry=[{"mag": 17.0, "ostat": 1.0}],
    )
    common_values = (DATE, 1, "1P", MIDNIGHT_JD + 0.25, "r", 18)
    assert actual == [
        (1, *common_values, True, 17, 1),
        (2, *common_values, False, None, None),
    ]


@pytest.mark.parametrize("points_per_part", [1000, 16])
def test_recovers_six_hour_rotation_period_regardless_of_partitioning(
    spark, points_per_part
):
    rng = np.random.default_rng(13)
    times = MIDNIGHT_JD + rng.uniform(0, 40, 100)
    errors = rng.uniform(0.02, 0.1, 100)
    mags = (
        18 + 0.2 * np.sin(2 * np.pi * 8 * (times - MIDNIGHT_JD)) + rng.normal(0, errors)
    )
    # Object 2 has a constant magnitude, and object 3 has too few points.
    points = [
        *((1, *point) for point in zip(times, mags, errors)),
        *((2, time, 17.3, 0.1) for time in times[:20]),
    ]
    points += [(3, time, 17.3, 0.1) for time in times[:19]]
    detections_df = create_df(
        spark,
        "detections",
        [
            {"objid": objid, "obsjd": jd, "nightid": int(jd)}
            for objid, jd, _, _ in points
        ],
    )
    photometry_df = create_df(
        spark,
        "photometry",
        [{"mag": mag, "mag_err": error} for *_, mag, error in points],
    )
    actual_df = periods.estimate_rotation_periods(
        detections_df, photometry_df, points_per_part=points_per_part
    )
    expected_rotating = {
        "objid": 1,
        "n_points": 100,
        **brute_force.find_best_frequency(times, mags, errors),
    }
    assert expected_rotating["period_hours"] == pytest.approx(6, abs=0.002)
    assert_same_rows(
        actual_df,
        [
            expected_rotating,
            {
                "objid": 2,
                "n_points": 20,
                "frequency": 0.5,
                "period_hours": 96,
                "power": 0,
            },
        ],
    )
