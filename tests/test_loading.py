import datetime
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightsky.plans import ingest, publish
from nightsky.plans.scope import Scope
from nightsky.sources import ephemeris_feed, fits, pointing_feed
from nightsky.sources.lightcurve_csv import read_lightcurves
from nightsky.sources.tables import SchemaError, read_checked_table
from tests.compare import to_sorted_tuples
from tests.rows import (
    DATE,
    MIDNIGHT_JD,
    NOON,
    image,
    append_table_files,
    pointing,
    make_ephemeris_response,
    create_df,
)


def test_invalid_pointings_get_first_matching_rejection_reason(spark):
    # These lines are synthetic, and most of them are deliberately corrupted.
    expected_reasons = {
        " 2458792.75 , +1.5e1 , -.5 , 1. , R ,  , +64 ": None,
        "2458792.75,0,90,10,g,25,2147483647": None,
        None: "malformed",
        "": "malformed",
        "2458792.75,10,0,1,g,25,64,": "malformed",
        "<html>" + "error, " * 5000: "malformed",
        "obsjd,ra_deg,dec_deg,half_deg,band,zeropoint,side_px": "bad_value",
        **{
            f"2458792.75,{ra},0,1,g,25,64": "bad_value"
            for ra in ("NaN", "inf", "1e999", "1d", "0x1p3", "\t1", "")
        },
        **{
            f"2458792.75,400,0,1,g,25,{side}": "bad_value"
            for side in ("64.0", "2147483648", "64\n", "")
        },
        "2458792.75,10,0,1, ,25,64": "bad_value",
        "2458792.75,10,0,1,g,n/a,64": "bad_value",
        "2400000,10,0,1,g,25,64": "out_of_range",
        "2458792.75,360,0,1,g,25,64": "out_of_range",
        "2458792.75,10,-90.1,1,g,25,64": "out_of_range",
        "2458792.75,10,0,0,g,25,64": "out_of_range",
        "2458792.75,10,0,1,g,25,0": "out_of_range",
    }
    feed_df = create_df(
        spark,
        "pointing_feed",
        [{"csv_line": line} for line in expected_reasons]
        + [{"csv_line": "?", "expid": None}],
    )
    parsed_rows = pointing_feed.parse_pointings(feed_df).orderBy("msgid").collect()
    assert {row.csv_line: row.reason for row in parsed_rows} == expected_reasons | {
        "?": "no_id"
    }
    assert parsed_rows[0][4:11] == (2458792.75, 15, -0.5, 1, "r", None, 64)


def test_load_pointings_keeps_latest_valid_record_across_loads(
    spark, catalog, tmp_path
):
    tables = {"nights": [{"nightid": 7}], "exposures": [{"nightid": 7}] * 3}
    catalog.attach(append_table_files(tmp_path, **tables), *tables)
    later_jd = MIDNIGHT_JD + 2.25
    messages = [
        pointing(1, expid=1),
        pointing(2, expid=2, obsjd=later_jd),
        pointing(9, expid=4, obsjd=later_jd, band="g"),
        pointing(4, expid=4, obsjd=later_jd, band="z", minutes_late=5),
        pointing(5, expid=4, obsjd=later_jd, band="i", minutes_late=5),
        pointing(6, expid=4, half_deg=99, minutes_late=60),
    ]

    def load_messages(rows):
        return dict(
            to_sorted_tuples(
                ingest.load_pointings(catalog, create_df(spark, "pointing_feed", rows)),
                "expid",
                "outcome",
            )
        )

    def read_state():
        return [
            to_sorted_tuples(catalog.read(name))
            for name in ("exposures", "nights", "pointing_quarantine")
        ]

    assert load_messages(messages * 2) == {1: "kept", 2: "updated", 4: "inserted"}
    stored_exposures = to_sorted_tuples(
        catalog.read("exposures"), "expid", "nightid", "band"
    )
    assert stored_exposures == [(1, 7, "r"), (2, 9, "r"), (3, 7, "r"), (4, 9, "i")]
    assert to_sorted_tuples(catalog.read("nights"), "nightid", "exposures") == [
        (7, 100),
        (8, 0),
        (9, 2),
    ]
    assert to_sorted_tuples(catalog.read("pointing_quarantine"), "msgid", "reason") == [
        (6, "out_of_range")
    ]

    state_before_replay = read_state()
    assert load_messages([messages[2], messages[5]]) == {4: "kept"}
    assert read_state() == state_before_replay


def test_invalid_sample_does_not_reject_whole_reply(spark):
    # These payloads are synthetic, and most of them are deliberately corrupted.
    valid_sample = '{"jd": 2458792.5, "ra_deg": 1, "dec_deg": 2e0, "vmag": "17.5", "rh": "NaN", "delta": 1e999, "x": {"jd": 0}}'
    payloads = [
        f'{{"samples": [3, null, {{"jd": "n.a."}}, {{"jd": 2458792.5, "ra_deg": 360, "dec_deg": 0}}, {valid_sample}]}}',
        f'{{"samples": [{valid_sample}]',
        f'{{"samples": [{valid_sample}]}} trailing',
        "{'samples': []}",
        None,
        '{"error": "no such target"}',
        f'{{"samples": {valid_sample}}}',
        '{"samples": []}',
    ]
    replies = [{"desg": " 1P ", "payload": payload} for payload in payloads] + [
        make_ephemeris_response("  ", []),
        make_ephemeris_response(None, []),
    ]
    parsed_df = ephemeris_feed.parse_replies(
        ephemeris_feed.select_replies(create_df(spark, "ephemeris_feed", replies))
    )
    assert to_sorted_tuples(ephemeris_feed.get_latest_samples(parsed_df)) == [
        ("1P", 2458792.5, 1, 2, *[None] * 7)
    ]
    rejected_rows = to_sorted_tuples(
        ephemeris_feed.get_rejected_samples(parsed_df), "replyid", "position", "reason"
    )
    assert rejected_rows[:4] == [
        (1, 0, "no_time"),
        (1, 1, "no_time"),
        (1, 2, "no_time"),
        (1, 3, "bad_position"),
    ]
    assert [replyid for replyid, *_ in rejected_rows[4:]] == [2, 3, 4, 5, 6, 7, 9, 10]


def test_load_ephemerides_upserts_by_target_and_time(spark, catalog, tmp_path):
    tables = {
        "objects": [{"objid": 5, "desg": "1P"}, {"objid": 2, "desg": "1P"}],
        "ephemerides": [
            {"objid": objid, "jd": MIDNIGHT_JD + day, "vmag": 9.0}
            for objid in (2, 70)
            for day in (0, 1)
        ],
    }
    catalog.attach(append_table_files(tmp_path, **tables), *tables)
    previous_noon = NOON - datetime.timedelta(days=1)
    replies = [
        make_ephemeris_response("1P", [{"jd": MIDNIGHT_JD, "vmag": 1.0}]),
        make_ephemeris_response(
            "1P",
            [
                {"jd": MIDNIGHT_JD, "vmag": 2.0},
                {"jd": MIDNIGHT_JD, "vmag": None},
                {"jd": MIDNIGHT_JD + 1},
            ],
        ),
        make_ephemeris_response(
            "1P", [{"jd": MIDNIGHT_JD, "vmag": 3.0}], received_at=previous_noon
        ),
        make_ephemeris_response(
            "1p", [{"jd": MIDNIGHT_JD + 0.999}, {"jd": MIDNIGHT_JD - 0.001}]
        ),
        make_ephemeris_response("unwanted", [{"jd": MIDNIGHT_JD}]),
    ]
    states = []
    for _ in range(2):
        ingest.load_ephemerides(
            catalog,
            create_df(spark, "ephemeris_feed", replies),
            ["1P", "1p"],
            DATE,
            DATE,
        )
        states.append(
            (
                to_sorted_tuples(catalog.read("objects")),
                to_sorted_tuples(catalog.read("ephemerides"), "objid", "jd", "vmag"),
            )
        )
    objects, samples = states[0]
    new_id, new_desg = objects[-1]
    assert len(objects) == 3 and new_desg == "1p" and new_id > 70
    assert [(objid, vmag) for objid, _, vmag in samples] == [
        (2, None),
        (2, 9),
        (70, 9),
        (70, 9),
        (new_id, 18),
    ]
    assert states[1] == states[0]


@pytest.mark.parametrize("columns", [{"objid": [1]}, {"objid": [1], "desg": [2060]}])
def test_missing_or_mistyped_column_raises_schema_error(spark, tmp_path, columns):
    pq.write_table(pa.table(columns), tmp_path / "objects.parquet")
    with pytest.raises(SchemaError, match="desg"):
        read_checked_table(spark, str(tmp_path), "objects")


def test_import_partitions_rows_by_detection_night(catalog, tmp_path):
    input_dir = append_table_files(
        tmp_path,
        objects=[{}],
        nights=[{}],
        detections=[{"nightid": 1}, {"nightid": 2}],
        photometry=[{"ostat": math.nan}, {"ostat": 2.0}, {"ostat": 3.0}],
        cutouts=[{"foundid": 2, "nightid": 1}],
    )
    for _ in range(2):
        ingest.import_tables(catalog, input_dir, ["cutouts"])
    assert to_sorted_tuples(catalog.read("photometry"), "nightid", "ostat") == [
        (1, None),
        (2, 2),
    ]
    assert to_sorted_tuples(catalog.read("photometry_quarantine"), "foundid") == [(3,)]
    assert to_sorted_tuples(Scope(nights=[2]).read(catalog, "cutouts"), "foundid") == [
        (2,)
    ]


def test_lightcurve_csv_round_trip_is_lossless(spark, catalog, tmp_path):
    designations = [
        None,
        "",
        " 1P ",
        "a,b",
        'say "x"',
        "end\n",
        "a\r\nb",
        "\r",
        "back\\",
        "\\N",
        "#1",
        "Šteins",
        '"',
        "\t",
    ]
    tables = {
        "objects": [
            {"objid": objid, "desg": desg} for objid, desg in enumerate(designations)
        ],
        "detections": [
            {"objid": objid, "obsjd": MIDNIGHT_JD - n / 3}
            for objid in range(len(designations))
            for n in (1, 2)
        ],
        "photometry": [{"flux": 1e-300 / 7, "mag": None}] * (2 * len(designations)),
    }
    catalog.attach(append_table_files(tmp_path, **tables), *tables)
    publish.export_lightcurves(catalog, str(tmp_path / "all"))
    exported_df = read_lightcurves(spark, str(tmp_path / "all"))
    assert to_sorted_tuples(
        exported_df, "objid", "seq", "desg", "obsjd", "flux", "mag"
    ) == [
        (objid, seq, desg, MIDNIGHT_JD - (3 - seq) / 3, 1e-300 / 7, None)
        for objid, desg in enumerate(designations)
        for seq in (1, 2)
    ]

    publish.export_lightcurves(
        catalog, str(tmp_path / "one"), Scope.of(catalog, ["Šteins"])
    )
    lines = [
        line
        for file in sorted((tmp_path / "one").glob("*.csv"))
        for line in file.read_text().splitlines()[1:]
    ]
    assert [line.split(",")[2:4] for line in lines] == [
        ["Šteins", "1"],
        ["Šteins", "2"],
    ]


def test_fits_files_round_trip_and_corrupt_files_are_quarantined(
    spark, catalog, tmp_path
):
    pixels = np.random.default_rng(8).normal(size=(31, 29))
    pixels[4, 5] = np.nan
    rows = [{"target_x": 1e-7 / 3, "target_y": -2.0, **image(pixels)}] * 2 + [
        {"pixels": [1.0]}
    ]
    cutouts_df = create_df(spark, "cutouts", rows)
    fits_dir = tmp_path / "files"
    fits.write_cutout_files(cutouts_df, str(fits_dir))
    valid_bytes = (fits_dir / "1" / "2.fits").read_bytes()
    assert len(valid_bytes) == 3 * 2880 and valid_bytes.startswith(
        b"SIMPLE  =                    T"
    )

    # These files are deliberately corrupted for the test.
    (fits_dir / "1" / "2.fits").write_bytes(valid_bytes[:4000])
    (fits_dir / "page.fits").write_bytes(b"<html>not found</html>" * 9000)
    (fits_dir / "integers.fits").write_bytes(valid_bytes.replace(b"-32", b" 16", 1))
    ingest.load_cutout_files(catalog, str(fits_dir))
    columns = [column for column in cutouts_df.columns if column != "nightid"]
    assert (
        to_sorted_tuples(catalog.read("cutouts"), *columns)
        == to_sorted_tuples(cutouts_df, *columns)[:1]
    )
    assert to_sorted_tuples(
        catalog.read("cutout_file_quarantine"), "foundid", "reason"
    ) == [
        (None, "bad_header"),
        (2, "incomplete_image"),
        (2, "unsupported_format"),
        (3, "incomplete_image"),
    ]

    (fits_dir / "1" / "2.fits").write_bytes(valid_bytes)
    ingest.load_cutout_files(catalog, str(fits_dir))
    assert to_sorted_tuples(catalog.read("cutouts"), "foundid") == [(1,), (2,)]
    assert catalog.read("cutout_file_quarantine").count() == 3
