import datetime

import numpy as np
import pytest

from nightsky.operators import lightcurves
from nightsky.sources.schemas import TABLES
from tests.compare import to_sorted_tuples
from tests.rows import DATE, MIDNIGHT_JD, create_df


def split(rows):
    """Split combined rows into detections and photometry, deriving default `nightid` and `obsjd` from `day`."""
    dated_rows = [
        {"nightid": row.get("day", 0), "obsjd": MIDNIGHT_JD + row.get("day", 0) + 0.25}
        | row
        for row in rows
    ]
    return {
        name: [
            {column: row[column] for column in row if column in TABLES[name].types}
            for row in dated_rows
        ]
        for name in ("detections", "photometry")
    }


def create_measurement_dfs(spark, rows):
    return [
        create_df(spark, name, table_rows) for name, table_rows in split(rows).items()
    ]


def date_at_offset(days):
    return DATE + datetime.timedelta(days=days)


def test_chi_square_is_numerically_stable_with_very_unequal_errors(spark):
    rows = [
        {"mag": 19.123456, "mag_err": 1e-6},
        {"mag": 19.323456},
        {"objid": 2, "mag": 17.0},
    ]
    assert to_sorted_tuples(
        lightcurves.nightly_points(*create_measurement_dfs(spark, rows)),
        "n_points",
        "mean_mag",
        "chi2",
    ) == [
        (1, pytest.approx(17), None),
        pytest.approx((2, 19.123456, 4), abs=1e-7),
    ]


def test_colors_pair_nearest_measurement_and_break_ties_by_earliest(spark):
    measurements = [
        ("r", 0.25, 17.0),
        ("r", 0.25, 10.0),
        ("g", 0.375, 17.5),
        ("r", 0.5, 16.0),
        ("g", 0.75, 17.0),
    ]
    rows = [
        {"band": band, "obsjd": MIDNIGHT_JD + time, "mag": mag}
        for band, time, mag in measurements
    ]
    rows += [{"day": 1, "band": "g", "mag": 5.0}, {"day": 1, "band": "R", "mag": 5.0}]
    assert to_sorted_tuples(
        lightcurves.colors(*create_measurement_dfs(spark, rows))
    ) == [(1, 2, 1, 0.75, 0.5, 1.0)]


def test_brightness_law_is_recovered_only_with_enough_points_and_distance_range(spark):
    def make_measurements(objid, distances):
        return [
            {"objid": objid, "rh": rh, "delta": 10.0, "mag": 13 + 10 * np.log10(rh)}
            for rh in distances
        ]

    rows = (
        make_measurements(1, [1, 1.5, 2, 3, 4])
        + make_measurements(2, [2, 2.01, 2.02, 2.03, 2.04])
        + make_measurements(3, [1, 2, 3, 4])
        + make_measurements(4, [2] * 5)
    )
    objects_df = create_df(
        spark, "objects", [{"objid": objid, "desg": "1P"} for objid in (1, 2, 3, 4)]
    )
    fits_df = lightcurves.fit_brightness_laws(
        objects_df, *create_measurement_dfs(spark, rows)
    ).drop("band")
    assert to_sorted_tuples(fits_df) == [pytest.approx((1, 5, 8, 4, 0), abs=1e-6)]
