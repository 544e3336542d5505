import numpy as np
import pytest

from nightsky.functions import sphere
from nightsky.operators import companions, ephemeris, search, sky, sky_area
from nightsky.plans import detect
from nightsky.plans.scope import Scope
from nightsky.queries.sql import load_sql
from nightsky.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.rows import DATE, MIDNIGHT_JD, append_table_files, create_df


def sample_sky_positions(rng, ra_deg, dec_deg, spread_deg):
    x, y, z = np.array(
        [1, *np.radians(rng.normal(0, spread_deg, 2))]
    ) @ brute_force.sky_axes(ra_deg, dec_deg)
    return {
        "ra_deg": np.degrees(np.arctan2(y, x)) % 360,
        "dec_deg": np.degrees(np.arctan2(z, np.hypot(x, y))),
    }


@pytest.fixture(scope="module")
def awkward_sky(tmp_path_factory):
    """Write edge-case tables with extreme object speeds, field sizes and uncertainties, covering both poles and RA 0."""
    rng = np.random.default_rng(4)
    centres = [(0, 90), (0, -90), (0, 0), (45, 35)]
    samples = [
        {
            "objid": objid,
            "jd": MIDNIGHT_JD + day_offset,
            "ra3sig": rng.choice([None, -5.0, 1.0, 900.0, 20000.0, 5e6]),
            "dec3sig": rng.choice([None, 1.0, 900.0, 20000.0, 5e6]),
            "sun_pa_deg": rng.choice([None, 5.0, 355.0, 170.0]),
            **sample_sky_positions(
                rng, *centres[objid % 4], [0.02, 0.5, 8, 200, 0.1][objid % 5]
            ),
        }
        for objid in range(60)
        for day_offset in np.cumsum(rng.choice([0.01, 0.25, 1, 9], rng.integers(1, 7)))
        - 4
    ]
    exposures = [
        {
            "obsjd": MIDNIGHT_JD + rng.random() * 5,
            "half_deg": rng.choice([0.01, 0.2, 0.4, 1.5, 10, 40]),
            **sample_sky_positions(
                rng, *centres[i % 4], rng.choice([0.01, 0.5, 5, 60])
            ),
        }
        for i in range(500)
    ]
    exposures += [
        {"ra_deg": 123.0, "dec_deg": 90.0, "half_deg": 1.0},
        {"ra_deg": 0.0, "dec_deg": -90.0},
    ]
    return append_table_files(
        tmp_path_factory.mktemp("sky"),
        ephemerides=samples + samples[::5],
        exposures=exposures,
    )


@pytest.mark.parametrize(
    ("operator", "name"),
    [
        (search.footprint_matches, "footprint_matches"),
        (search.near_misses, "uncertainty_search"),
    ],
)
def test_grid_search_matches_brute_force(spark, awkward_sky, operator, name):
    actual_df = operator(
        read_table(spark, awkward_sky, "ephemerides"),
        read_table(spark, awkward_sky, "exposures"),
    )
    expected = run_sql(awkward_sky, load_sql(name))
    assert expected.num_rows > 500
    assert_same_rows(actual_df, expected, 1e-6)


def test_conjunctions_match_brute_force(spark, awkward_sky):
    expected = run_sql(awkward_sky, load_sql("predicted_conjunctions"))
    assert expected.num_rows > 10
    assert_same_rows(
        ephemeris.find_conjunctions(read_table(spark, awkward_sky, "ephemerides")),
        expected,
        1e-6,
    )


def test_segments_are_half_open_and_footprint_edges_are_inclusive(spark):
    samples_df = create_df(
        spark, "ephemerides", [{"jd": MIDNIGHT_JD + day} for day in (0, 1, 2)]
    )
    boundary_exposure = {"ra_deg": 10 + np.degrees(np.arctan(np.radians(0.09)))}
    exposures = [{"obsjd": MIDNIGHT_JD + day} for day in (-0.001, 0, 1, 2)]
    exposures += [boundary_exposure, {"ra_deg": 10.0901}, {"ra_deg": 190.0}]
    matches_df = search.footprint_matches(
        samples_df, create_df(spark, "exposures", exposures)
    )
    assert to_sorted_tuples(matches_df, "expid") == [(2,), (3,), (5,)]


def test_footprint_matches_handles_antipodal_samples(spark):
    samples_df = create_df(
        spark,
        "ephemerides",
        [{"jd": MIDNIGHT_JD, "ra_deg": 0.0}, {"jd": MIDNIGHT_JD + 1, "ra_deg": 180.0}],
    )
    pointings = [(0.25, 0.0), (0.5, 0.0), (0.75, 180.0), (0.75, 0.0)]
    exposures_df = create_df(
        spark,
        "exposures",
        [
            {"obsjd": MIDNIGHT_JD + day_offset, "ra_deg": ra}
            for day_offset, ra in pointings
        ],
    )
    assert to_sorted_tuples(
        search.footprint_matches(samples_df, exposures_df), "expid"
    ) == [(1,), (3,)]


def test_overlapping_searches_do_not_insert_duplicate_detections(catalog, tmp_path):
    tables = {
        "objects": [{"objid": 1, "desg": "1P"}, {"objid": 2, "desg": "2P"}],
        "nights": [{}],
        "ephemerides": [
            {"objid": objid, "jd": MIDNIGHT_JD + day}
            for objid in (1, 2)
            for day in (0, 2)
        ],
        "exposures": [{}, {"nightid": 2, "obsjd": MIDNIGHT_JD + 1.25}],
        "photometry": [{"foundid": 9000}],
    }
    catalog.attach(append_table_files(tmp_path, **tables), *tables)
    assert to_sorted_tuples(
        detect.search(catalog, Scope.of(catalog, ["2P"])), *detect.DETECTION_KEY
    ) == [(2, 1), (2, 2)]
    assert to_sorted_tuples(
        detect.search(catalog, Scope.of(catalog, date=DATE)), *detect.DETECTION_KEY
    ) == [(1, 1)]
    assert to_sorted_tuples(detect.search(catalog), *detect.DETECTION_KEY) == [(1, 2)]
    detection_ids = {
        foundid
        for (foundid,) in to_sorted_tuples(catalog.read("detections"), "foundid")
    }
    assert len(detection_ids) == 4 and min(detection_ids) > 9000


def test_interpolation_handles_angle_wraparound_and_propagates_nulls(spark):
    samples = [
        {"jd": MIDNIGHT_JD + 0.25, "ra_deg": 359.0, "sun_pa_deg": 350.0},
        {
            "jd": MIDNIGHT_JD + 2.25,
            "ra_deg": 3.0,
            "sun_pa_deg": 30.0,
            "vmag": None,
            "rh": 3.0,
        },
        {"objid": 2, "jd": MIDNIGHT_JD + 0.25},
    ]
    positions_df = ephemeris.nightly_positions(create_df(spark, "ephemerides", samples))
    first, second = to_sorted_tuples(
        positions_df, "night_date", "ra_deg", "sun_pa_deg", "rh", "vmag"
    )
    assert first == (DATE, pytest.approx(359), 350, 1, None)
    assert second[1:] == (pytest.approx(1), 10, 2, None)


def test_finds_leading_interior_and_trailing_coverage_gaps(spark):
    start_jd = MIDNIGHT_JD + 1
    days_by_objid = {
        1: [-3, 1, 5, 9, 13, 17],
        2: [2, 3, 3, 7.5, 12, 14],
        3: [],
        4: [-4, 0, 16, 20],
        99: [1, 2],
    }
    samples_df = create_df(
        spark,
        "ephemerides",
        [
            {"objid": objid, "jd": start_jd + day}
            for objid in days_by_objid
            for day in days_by_objid[objid]
        ],
    )
    objects_df = create_df(
        spark, "objects", [{"objid": objid} for objid in (1, 2, 3, 4)]
    )
    gaps_df = ephemeris.find_coverage_gaps(
        objects_df, samples_df, create_df(spark, "nights", [{}])
    ).drop("desg")
    actual = [
        (objid, gap_number, gap_start - start_jd, gap_end - start_jd)
        for objid, gap_number, gap_start, gap_end in to_sorted_tuples(gaps_df)
    ]
    assert actual == [
        (2, 1, 0, 2),
        (2, 2, 3, 12),
        (2, 3, 14, 16),
        (3, 1, 0, 16),
        (4, 1, 0, 16),
    ]


def test_frame_transforms_match_reference_coordinates(spark):
    galactic_centre = (266.40499, -28.93617)
    ecliptic_pole = (270.0, 90 - sphere.OBLIQUITY)
    coordinates = [galactic_centre, ecliptic_pole, (0.0, 90.0), (0.0, 0.0)]
    positions_df = create_df(
        spark, "detections", [{"ra_deg": ra, "dec_deg": dec} for ra, dec in coordinates]
    )
    centre, pole, north, equinox = (
        sky.with_frame_coordinates(positions_df).orderBy("foundid").collect()
    )
    assert ((centre.galactic_lon + 180) % 360, centre.galactic_lat) == pytest.approx(
        (180, 0), abs=1e-4
    )
    assert pole.ecliptic_lat == pytest.approx(90, abs=1e-9)
    assert (north.galactic_lon, north.ecliptic_lon) == pytest.approx(
        (sphere.GALACTIC_LONGITUDE_OF_POLE, 90)
    )
    assert (equinox.ecliptic_lon, equinox.ecliptic_lat) == (0, 0)


def test_sky_area_handles_poles_cube_corners_and_mixed_footprint_sizes(spark):
    rng = np.random.default_rng(5)
    footprints_by_night = [
        [(10.0, 0.0, 0.5)] * 50,
        [(0.0, 90.0, 2.0), (45.0, 90.0, 2.0), (0.0, -89.9, 0.3)],
        [(45.0, 35.26, 10.0), (50.0, 30.0, 1e-7), (200.0, 0.0, 1e-7)],
        [(float(ra), 0.013, 0.18) for ra in range(360)],
        [(0.0, 0.0, 1.44)] + [(ra / 10, 50.0, 0.02) for ra in range(400)],
        [
            (
                *sample_sky_positions(rng, 0, 44, 1).values(),
                rng.choice([0.05, 0.2, 0.9]),
            )
            for _ in range(80)
        ],
        [(300.0, -60.0, 80.0)],
    ]
    rows = [
        {"nightid": nightid, "ra_deg": ra, "dec_deg": dec, "half_deg": half_deg}
        for nightid, footprints in enumerate(footprints_by_night)
        for ra, dec, half_deg in footprints
    ]
    areas = to_sorted_tuples(
        sky_area.compute_nightly_sky_area(create_df(spark, "exposures", rows))
    )
    assert [count for _, count, _, _ in areas] == [
        len(footprints) for footprints in footprints_by_night
    ]
    assert [area for *_, area in areas] == pytest.approx(
        [brute_force.union_area(footprints, 60) for footprints in footprints_by_night],
        rel=0.05,
    )


def test_companion_groups_require_three_shared_exposures_and_are_transitive(spark):
    def make_detections(objid, x, expids):
        return [{"objid": objid, "expid": expid, "x": x} for expid in expids]

    linked_rows = (
        make_detections(5, 18.1, [1, 2, 3])
        + make_detections(3, 24.1, [1, 2, 3, 4, 5, 6])
        + make_detections(9, 24.1, [4, 5, 6])
    )
    distant_rows = make_detections(7, 12.09, [1, 2, 3])
    infrequent_rows = make_detections(8, 20.0, [1, 1, 2, 2])
    groups_df = companions.companion_groups(
        create_df(spark, "detections", linked_rows + distant_rows + infrequent_rows)
    )
    assert to_sorted_tuples(groups_df) == [(3, 3, 3, 2), (5, 3, 3, 1), (9, 3, 3, 1)]


def test_skipping_crowded_exposures_preserves_companion_links(spark):
    rng = np.random.default_rng(12)
    detection_counts = [400, 300, 200, 150] + [25] * 12
    rows = [
        {
            "expid": expid,
            "objid": rng.integers(120),
            "x": rng.uniform(0, 40),
            "y": rng.uniform(0, 40),
        }
        for expid, n_detections in enumerate(detection_counts)
        for _ in range(n_detections)
    ]
    baseline_links, links_with_skipping = (
        to_sorted_tuples(
            companions.find_companion_links(
                create_df(spark, "detections", rows), limit=n
            )
        )
        for n in (999, 99)
    )
    assert len(baseline_links) > 100 and links_with_skipping == baseline_links
