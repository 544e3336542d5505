"""Predicting measured magnitudes by correcting the ephemeris magnitude.

The correction is the sum of three offsets: per object type and band, per object, and per object
and band. Each is fitted to the residuals of the previous levels and is shrunk towards zero when
there are few measurements, so an object with no measurements falls back to the offset of its type.
The model size grows with the number of objects, so it is saved as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from nightsky.functions.criteria import has_prediction
from nightsky.operators.hot_groups import group_median
from nightsky.operators.lightcurves import SERIES_KEY, good_measurements
from nightsky.operators.lookups import with_comet_flag
from nightsky.sources.scratch import materialize

_LEVELS = {
    "kind": {"is_comet": "boolean", "band": "string"},
    "object": {"objid": "bigint"},
    "series": {"objid": "bigint", "band": "string"},
}

# Weight of the zero-offset prior. For comparison, a series of n measurements has weight n / (n + 2).
_PRIOR_WEIGHT = 0.15


def train(
    detections: DataFrame, photometry: DataFrame, objects: DataFrame, path: str
) -> None:
    """Fit the offsets to the given detections and save them to the new directory `path`."""
    measurements = good_measurements(detections.filter(has_prediction()), photometry)
    residuals = materialize(
        measurements.selectExpr(*SERIES_KEY, "mag - vmag AS residual")
    )
    # Use medians so the model is robust to outbursts and contaminated points.
    medians = group_median(
        residuals, SERIES_KEY, "residual", expr("count(*) / (count(*) + 2) AS weight")
    )
    series = materialize(with_comet_flag(medians, objects)).withColumn(
        "offset", lit(0.0)
    )
    level_offset = expr(
        f"sum(weight * (median - offset)) / (sum(weight) + {_PRIOR_WEIGHT}D) AS step"
    )
    for level, key_types in _LEVELS.items():
        series.groupBy(*key_types).agg(level_offset).write.parquet(f"{path}/{level}")
        series = _add_offset(series, level, path)


def with_forecast(detections: DataFrame, objects: DataFrame, path: str) -> DataFrame:
    """Return the detections that have an ephemeris magnitude, with `predicted_mag` from the model at `path`."""
    df = with_comet_flag(detections.filter(has_prediction()), objects).withColumn(
        "offset", lit(0.0)
    )
    for level in _LEVELS:
        df = _add_offset(df, level, path)
    return df.selectExpr(*detections.columns, "vmag + offset AS predicted_mag")


def _add_offset(df: DataFrame, level: str, path: str) -> DataFrame:
    key_types = _LEVELS[level]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in (key_types | {"step": "double"}).items()
    )
    offsets = df.sparkSession.read.schema(schema).parquet(f"{path}/{level}")
    return (
        df.join(offsets, list(key_types), "left")
        .withColumn("offset", expr("offset + coalesce(step, 0)"))
        .drop("step")
    )
