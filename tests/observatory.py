"""Test data for a small synthetic observatory: two stationary comets, each at the centre of its own field."""

from __future__ import annotations

from pathlib import Path

from nightsky.sources.catalog import Catalog
from nightsky.sources.schemas import FRAMES
from tests.compare import to_dicts
from tests.rows import (
    MIDNIGHT_JD,
    make_point_source,
    pointing,
    make_ephemeris_response,
    split_into_tiles,
)

FIELDS = {"29P": 10.0, "2P": 200.0}

RESULT_TABLES = (
    "objects",
    "nights",
    "exposures",
    "ephemerides",
    "detections",
    "cutouts",
    "photometry",
    "projections",
    "stacks",
    "previews",
)
PRODUCTS = ("snapshot", "previews", *(f"sky_{frame}" for frame in FRAMES))


def make_ephemeris_reply(desg: str, ra_deg: float | None = None, **columns) -> dict:
    return make_ephemeris_response(
        desg,
        [
            {"jd": MIDNIGHT_JD + day, "ra_deg": ra_deg or FIELDS[desg]}
            for day in range(-4, 10)
        ],
        **columns,
    )


def make_pointing_message(
    msgid: int, expid: int, day: int, target: str = "29P", **overrides
) -> dict:
    """Build the pointing message for an exposure of the target comet's field."""
    defaults = {
        "obsjd": MIDNIGHT_JD + day + 0.25 + expid / 1000,
        "ra_deg": FIELDS[target],
        "side_px": 31,
    }
    return pointing(msgid, expid, **defaults | overrides)


def pixels(counts_by_exposure: dict[int, float]) -> list[dict]:
    return [
        tile
        for expid, counts in counts_by_exposure.items()
        for tile in split_into_tiles(expid, make_point_source(counts, 31))
    ]


def read_catalog_contents(catalog: Catalog) -> dict[str, list[dict]]:
    """Return the committed rows of every result table, plus the published products keyed as `site/<product>`."""
    committed_catalog = Catalog(catalog.spark, catalog.folder.path)
    rows_by_table = {
        name: to_dicts(committed_catalog.read_plain(name)) for name in RESULT_TABLES
    }
    return rows_by_table | {
        f"site/{name}": to_dicts(committed_catalog.site.read(name)) for name in PRODUCTS
    }


def corrupt_files(catalog: Catalog, pattern: str) -> None:
    """Corrupt the matching Parquet files so that any job that reads one fails."""
    files = list(Path(catalog.folder.path).glob(f"{pattern}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not parquet")
