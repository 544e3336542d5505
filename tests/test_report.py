import datetime
import json
from urllib.parse import quote

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from nightsky.functions.text import format_one_decimal, percent_encode
from nightsky.operators import lookups, nightly, uncertainty
from nightsky.operators.report import Report
from nightsky.plans import publish
from tests.compare import to_sorted_tuples
from tests.rows import DATE, MIDNIGHT_JD, append_table_files, create_df

BASE_URL = "https://sky.example/browse"
ONE_DAY = datetime.timedelta(days=1)
COMETS = [{"objid": number, "desg": f"{number}P"} for number in range(1, 10)]


def build_comet_sightings(spark, detections):
    return nightly.aggregate_comet_detections(
        create_df(spark, "detections", detections), create_df(spark, "objects", COMETS)
    )


def test_designations_are_classified_without_normalization(spark):
    expected = {
        "29P": "suffix",
        "C/2019 Y4": "prefix",
        "A/2017 U1": "prefix",
        "Ceres": "prefix",
        "2060": "listed",
    }
    expected |= dict.fromkeys(
        [
            "73P-B",
            "2I",
            "29p",
            "c/2019 Y4",
            "20600",
            " C/1",
            "29P ",
            "29P\n",
            "٣P",
            "",
            None,
        ]
    )
    objects_df = create_df(
        spark,
        "objects",
        [{"objid": objid, "desg": desg} for objid, desg in enumerate(expected)],
    )
    classified_rows = lookups.classify_comets(objects_df).collect()
    assert {row.desg: row.matched_by for row in classified_rows} == expected
    assert all(row.is_comet is (row.matched_by is not None) for row in classified_rows)


def test_latest_night_is_resolved_by_date_not_id(spark):
    nights_df = create_df(
        spark,
        "nights",
        [{"nightid": 9, "night_date": DATE - ONE_DAY}, {"nightid": 2, "exposures": 0}],
    )
    assert lookups.resolve_night_ids(nights_df) == [2]
    assert lookups.resolve_night_ids(nights_df, "2019-11-04") == [9]
    assert lookups.resolve_night_ids(nights_df, "2001-01-01") == []


def test_uncertainty_limit_is_exclusive_and_null_counts_as_unknown(spark):
    uncertainties = [(1, 90.0, 120.0), (2, 90.0, 119.9), (2, None, 1.0)]
    detections_df = create_df(
        spark,
        "detections",
        [
            {"objid": objid, "ra3sig": ra3sig, "dec3sig": dec3sig}
            for objid, ra3sig, dec3sig in uncertainties
        ],
    )
    assert to_sorted_tuples(uncertainty.uncertainty_filter_stats(detections_df)) == [
        (1, 1, 1, 1, 1, 1)
    ]


def test_magnitude_coverage_bins_by_detection_not_by_object(spark):
    boundary_rows = [
        {"objid": objid, "vmag": vmag}
        for objid, vmag in enumerate([18.0, 20.0, 22.0, 23.0, 23.5, None, -99.0], 1)
    ]
    multi_bin_rows = [{"nightid": 2, "vmag": vmag} for vmag in (19.9, 19.8, 20.1)]
    nights_df = create_df(
        spark,
        "nights",
        [{"nightid": n, "night_date": DATE + n * ONE_DAY} for n in (1, 2, 3)],
    )
    coverage_df = nightly.magnitude_coverage(
        build_comet_sightings(spark, boundary_rows + multi_bin_rows),
        nights_df.select("nightid"),
    )
    assert to_sorted_tuples(coverage_df) == [
        (1, 1, 1, 1, 1, 7),
        (2, 0, 1, 1, 0, 1),
        (3, 0, 0, 0, 0, 0),
    ]


def test_brightest_comets_breaks_ties_by_object_id(spark):
    detections = [{"objid": objid} for objid in range(7, 1, -1)] + [
        {"objid": 1, "vmag": None},
        {"objid": 1, "ra3sig": 200.0},
    ]
    brightest_df = nightly.brightest_comets(build_comet_sightings(spark, detections))
    assert to_sorted_tuples(brightest_df, "position", "objid") == [
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]


@pytest.mark.parametrize(
    ("counts", "listed"), [([12, 11, 10, 10, 10, 10, 9], 6), ([10, 9, 8, 7, 6, 5], 5)]
)
def test_best_observed_includes_top_five_and_counts_above_nine_regardless_of_uncertainty(
    spark, counts, listed
):
    detections = [
        {"objid": objid, "ra3sig": 999.0}
        for objid, count in enumerate(counts, 1)
        for _ in range(count)
    ]
    ranked_df = nightly.with_nightly_rank(
        nightly.best_observed_comets(build_comet_sightings(spark, detections)),
        -col("n_detections"),
    )
    assert to_sorted_tuples(ranked_df, "position", "objid") == [
        (n, n) for n in range(1, listed + 1)
    ]


def test_outburst_candidates_include_any_object_at_or_above_threshold(spark):
    detections_df = create_df(
        spark, "detections", [{"objid": objid} for objid in (77, 77, 77, 1)]
    )
    photometry_df = create_df(
        spark,
        "photometry",
        [{"ostat": ostat} for ostat in (3.0, 4.5, None, 2.99, 50.0)],
    )
    assert to_sorted_tuples(
        nightly.outburst_candidates(detections_df, photometry_df)
    ) == [(1, 77, 4.5, 2)]


@pytest.mark.parametrize("nightids", [None, [2]])
def test_ephemeris_updates_have_unbounded_lookback(spark, nightids):
    uncertainty_changes = {
        1: ((6.0, 8.0), (1.5, 2.0), 1),
        2: ((6.0, 8.0), (3.0, 4.0), 1),
        3: ((6.0, 2.0), (1.0, 2.0), 1),
        4: ((6.0, 8.0), (1.5, 2.0), 0),
        5: ((None, 8.0), (1.5, 2.0), 1),
        6: ((6.0, 8.0), (1.5, 2.0), 15),
        7: ((6.0, 8.0), (1.5, 2.0), 30),
    }
    rows = [
        {
            "objid": objid,
            "nightid": nightid,
            "obsjd": MIDNIGHT_JD - days_ago,
            "ra3sig": errors[0],
            "dec3sig": errors[1],
        }
        for objid, (before, after, gap_days) in uncertainty_changes.items()
        for nightid, days_ago, errors in [
            (0, 40, (99.0, 99.0)),
            (1, gap_days, before),
            (2, 0, after),
        ]
    ]
    updates_df = uncertainty.find_ephemeris_updates(
        create_df(spark, "detections", rows), nightids
    )
    assert to_sorted_tuples(updates_df) == [(2, 1, 7.5), (2, 6, 0.5)]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(), min_size=50))
@example(["C/2019 Y4", "a+b*c~d%2Fe%7E", "Šteins\n", "".join(map(chr, range(128)))])
def test_percent_encode_matches_urllib_quote(spark, names):
    encoded_rows = (
        spark.createDataFrame(pa.table({"name": names}))
        .select(percent_encode(col("name")))
        .collect()
    )
    assert [row[0] for row in encoded_rows] == [quote(name) for name in names]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(-1e14, 1e14), min_size=50))
@example([18.25, 3.15, -0.04, 0.05, 1234567.85, *(n / 20 for n in range(-2000, 2000))])
def test_format_one_decimal_matches_python_formatting(spark, numbers):
    formatted_rows = (
        spark.createDataFrame(pa.table({"number": numbers}))
        .select(format_one_decimal("number"))
        .collect()
    )
    assert [row[0] for row in formatted_rows] == [f"{number:.1f}" for number in numbers]


ARCHIVE_TABLES = {
    "objects": [{"objid": 1, "desg": "C/2019 Y4"}],
    "nights": [
        {"nightid": 1, "exposures": 1},
        {"nightid": 2, "night_date": DATE - ONE_DAY, "exposures": 0},
        {"nightid": 3, "night_date": DATE - 2 * ONE_DAY, "exposures": 1200},
    ],
    "detections": [
        {"vmag": 18.25, "ra3sig": 1.5, "dec3sig": 2.0},
        {"objid": 404},
        {"nightid": 2, "obsjd": MIDNIGHT_JD - 0.75, "ra3sig": 6.0, "dec3sig": 8.0},
    ],
    "photometry": [{"ostat": 3.15}, {"ostat": 1234.0}],
}


def test_messages_for_nights_with_detections_no_exposures_and_no_detections(spark):
    report = Report(
        **{name: create_df(spark, name, rows) for name, rows in ARCHIVE_TABLES.items()},
        base_url=BASE_URL,
    )
    full_payload, no_exposures_payload, no_detections_payload = (
        json.loads(text)
        for _, text in to_sorted_tuples(report.messages("Test"), "nightid", "payload")
    )

    link = f"<{BASE_URL}?target=C/2019%20Y4|C/2019 Y4>"
    title = f"<{BASE_URL}|Test> Daily Summary"
    text = (
        f"On the night of <{BASE_URL}?date=2019-11-05|2019-11-05>, out of 1 exposure, 1 comet was found.\n"
        f"Possible outbursts:\n  {link} (3.1)\n  <{BASE_URL}?target=404|404> (1234.0)\n"
        f"Possible ephemeris updates:\n  {link} (7.5)\n\n"
    )
    fields = [
        {"title": "V (mag)", "value": "22<V≤23\n20<V≤22\n18<V≤20\n≤18", "short": True},
        {"title": "Comets covered", "value": "0\n0\n1\n0", "short": True},
        {"title": "Brightest comets:", "value": f"{link} (18.2)", "short": False},
        {"title": "Best-observed comets:", "value": f"{link} (1)", "short": False},
    ]
    fallback = "Test daily summary for 2019-11-05"
    assert full_payload == {
        "attachments": [
            {"fallback": fallback, "title": title, "text": text, "fields": fields}
        ]
    }

    notice = "No exposures were taken on 2019-11-04."
    assert no_exposures_payload == {
        "attachments": [{"fallback": notice, "title": title, "text": notice}]
    }

    (attachment,) = no_detections_payload["attachments"]
    assert attachment["text"].endswith(
        "out of 1200 exposures, 0 comets were found.\nNo suspected outbursts.\n\n"
    )
    assert [field["value"] for field in attachment["fields"][1:]] == [
        "0\n0\n0\n0",
        *["(not applicable)"] * 2,
    ]


def test_send_report_upserts_outbox_by_night_and_recipient(catalog, tmp_path):
    catalog.attach(append_table_files(tmp_path, **ARCHIVE_TABLES), *ARCHIVE_TABLES)
    assert publish.send_report(catalog, BASE_URL, "Test", dry_run=True).count() == 1
    assert catalog.is_empty("outbox")
    assert publish.send_report(catalog, BASE_URL, "Test", date="2001-01-01").isEmpty()

    publish.send_report(catalog, BASE_URL, "Old")
    publish.send_report(catalog, BASE_URL, "New")
    publish.send_report(catalog, BASE_URL, "Own", user="kim")
    outbox_df = catalog.read("outbox").selectExpr(
        "recipient", "left(fallback, 3) AS title"
    )
    assert to_sorted_tuples(outbox_df) == [("channel", "New"), ("user:kim", "Own")]


def test_rebuilding_one_report_preserves_other_nights(catalog, tmp_path):
    catalog.attach(append_table_files(tmp_path, **ARCHIVE_TABLES), *ARCHIVE_TABLES)
    publish.archive_reports(catalog, BASE_URL, "Old")
    publish.archive_reports(catalog, BASE_URL, "New", DATE)
    reports_df = catalog.read("reports").selectExpr(
        "nightid", "contains(title, 'New') AS is_new"
    )
    assert to_sorted_tuples(reports_df) == [(1, True), (2, False), (3, False)]
