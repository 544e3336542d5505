"""End-to-end pipeline tests on a small archive: outputs, recovery after interruption and idempotency."""

import json
import shutil
from pathlib import Path

import pytest

from nightsky import cli
from nightsky.plans import ingest
from nightsky.plans.publish import get_detection_details
from nightsky.sources.catalog import Catalog
from nightsky.sources.fits import write_cutout_files
from tests.compare import assert_same_rows
from tests.observatory import make_ephemeris_reply, pixels, make_pointing_message
from tests.rows import append_table_files, create_df

# 29P has steady brightness for three nights and an outburst on the fourth. The field of 2P is observed once.
EXPOSURES = [
    make_pointing_message(1, 1, -2),
    make_pointing_message(2, 2, -1),
    make_pointing_message(3, 3, 0),
    make_pointing_message(4, 4, 0),
    make_pointing_message(5, 5, 1),
    make_pointing_message(6, 6, 0, "2P"),
]
TILES = pixels({1: 1000, 2: 1000, 3: 1000, 4: 1100, 5: 10000, 6: 100})


def assert_same_tables(actual, expected):
    for name in expected:
        assert_same_rows(actual[name], expected[name])


def create_catalog_tracking_29p(spark, path):
    catalog = Catalog(spark, str(path))
    ingest.load_ephemerides(
        catalog, create_df(spark, "ephemeris_feed", [make_ephemeris_reply("29P")])
    )
    return catalog


@pytest.fixture(scope="module")
def tiles(spark):
    return create_df(spark, "image_tiles", TILES)


def test_cli_runs_pipeline_stages_individually(spark, tmp_path, capsys):
    landing_dir = append_table_files(
        tmp_path,
        pointing_feed=EXPOSURES[1:3] + EXPOSURES[5:],
        ephemeris_feed=[make_ephemeris_reply("29P")],
        image_tiles=TILES,
    )
    for command in [
        ["load-pointings", landing_dir, "--date", "2019-11-05"],
        [
            "load-ephemerides",
            landing_dir,
            "--targets",
            "29P",
            "--start",
            "2019-11-01",
            "--stop",
            "2019-11-30",
        ],
        ["search", "--targets", "29P"],
        ["cut-out", landing_dir],
        ["run-stage", "measure", "--force"],
        ["export", str(tmp_path / "curves"), "--targets", "29P"],
        ["report", "https://sky.example", "--dry-run"],
    ]:
        cli.main([str(tmp_path / "catalog"), *command])

    assert (
        "out of 2 exposures, 1 comet was found"
        in json.loads(capsys.readouterr().out)["attachments"][0]["text"]
    )
    (lightcurve_file,) = (tmp_path / "curves").glob("*.csv")
    header, row = (line.split(",") for line in lightcurve_file.read_text().splitlines())
    assert row[header.index("mag")] == "17.5"
