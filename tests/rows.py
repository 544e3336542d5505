"""Builders for small synthetic test tables. Tests specify the relevant columns; the rest use defaults."""

from __future__ import annotations

import datetime
import json
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from nightsky.functions.dates import midnight_jd
from nightsky.sources.schemas import INPUT_TABLES, POINTING_VALUE_COLUMNS

DATE = datetime.date(2019, 11, 5)
MIDNIGHT_JD = midnight_jd(DATE)
NOON = datetime.datetime(2019, 11, 5, 12)

_DEFAULTS = {
    "objid": 1,
    "nightid": 1,
    "night_date": DATE,
    "exposures": 100,
    "obsjd": MIDNIGHT_JD + 0.25,
    "ra_deg": 10.0,
    "dec_deg": 0.0,
    "half_deg": 0.09,
    "side_px": 32,
    "band": "r",
    "zeropoint": 25.0,
    "x": 15.0,
    "y": 15.0,
    "vmag": 18.0,
    "ra3sig": 1.0,
    "dec3sig": 1.0,
    "tmtp": 0.0,
    "rh": 1.0,
    "delta": 1.0,
    "sun_pa_deg": 270.0,
    "mag_err": 0.1,
    "target_x": 7.0,
    "target_y": 7.0,
    "width": 15,
    "height": 15,
    "tile_x": 0,
    "tile_y": 0,
    "size_bytes": 100,
    "written_at": NOON,
    "vetted_at": NOON,
    "received_at": NOON,
}
_AUTO_INCREMENT_COLUMNS = ("foundid", "expid", "msgid", "replyid", "vetid")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from partial rows. Omitted auto-increment IDs default to the 1-based row number."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in INPUT_TABLES[table_name].types.items()
        ]
    )
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(
        [
            _DEFAULTS | dict.fromkeys(_AUTO_INCREMENT_COLUMNS, n) | row
            for n, row in enumerate(rows, 1)
        ],
        schema,
    )


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def append_table_files(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each of the named tables in `folder`."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows),
            folder / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def image(pixels: np.ndarray) -> dict:
    """Convert a (y, x) array to image column values. NaN marks a masked pixel and becomes null."""
    height, width = pixels.shape
    return {
        "width": width,
        "height": height,
        "pixels": [None if np.isnan(v) else float(v) for v in pixels.ravel()],
    }


def as_array(pixels: list, side: int = 15) -> np.ndarray:
    return np.array(pixels, dtype=float).reshape(-1, side)


def make_point_source(counts: float, side: int = 15, sky: float = 100.0) -> np.ndarray:
    pixels = np.full((side, side), sky)
    pixels[side // 2, side // 2] += counts
    return pixels


def split_into_tiles(expid: int, pixels: np.ndarray) -> list[dict]:
    return [
        {
            "expid": expid,
            "tile_x": x // 16,
            "tile_y": y // 16,
            **image(pixels[y : y + 16, x : x + 16]),
        }
        for y in range(0, pixels.shape[0], 16)
        for x in range(0, pixels.shape[1], 16)
    ]


def pointing(msgid: int, expid: int, minutes_late: int = 0, **values) -> dict:
    csv_line = ",".join(
        str((_DEFAULTS | values)[name]) for name in POINTING_VALUE_COLUMNS
    )
    received_at = NOON + datetime.timedelta(minutes=minutes_late)
    return {
        "msgid": msgid,
        "expid": expid,
        "received_at": received_at,
        "csv_line": csv_line,
    }


def make_ephemeris_response(desg: str | None, samples: list[dict], **columns) -> dict:
    defaults = {
        name: _DEFAULTS[name]
        for name in INPUT_TABLES["ephemerides"].types
        if name not in ("objid", "jd")
    }
    return {
        "desg": desg,
        "payload": json.dumps({"samples": [defaults | sample for sample in samples]}),
        **columns,
    }
