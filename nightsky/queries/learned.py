"""Queries that train a model on detections before a split date and apply the saved model to the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightsky.functions.dates import Date, midnight_jd
from nightsky.models import (
    cutout_features,
    families,
    forecast,
    outburst_features,
    verdicts,
)
from nightsky.operators.lookups import with_designation
from nightsky.queries.inputs import tables
from nightsky.sources.scratch import materialize, create_scratch_folder


def outburst_vetting_model(
    spark: SparkSession,
    folder: str,
    split_date: Date = "2019-11-15",
    model_path: str | None = None,
) -> DataFrame:
    """Train on vetted outburst flags before `split_date` and predict the probability that each later flag is real."""
    vettings, *inputs = tables(
        spark, folder, "vettings", "detections", "photometry", "objects"
    )
    examples = verdicts.with_label(
        outburst_features.outburst_features(*inputs), vettings, "outburst"
    )
    predictions = _train_and_score(
        examples,
        list(outburst_features.FEATURES),
        split_date,
        _resolve_model_path(spark, model_path),
    )
    return predictions.select("foundid", "objid", "label", "p_real")


def cutout_quality_model(
    spark: SparkSession,
    folder: str,
    split_date: Date = "2019-11-15",
    model_path: str | None = None,
) -> DataFrame:
    """Train on vetted cutouts before `split_date` and predict the probability that each later cutout is clean."""
    vettings, *inputs = tables(spark, folder, "vettings", "cutouts", "detections")
    examples = verdicts.with_label(
        cutout_features.cutout_features(*inputs), vettings, "cutout"
    )
    predictions = _train_and_score(
        examples,
        cutout_features.FEATURES,
        split_date,
        _resolve_model_path(spark, model_path),
    )
    return predictions.select("foundid", "label", "p_real")


def magnitude_forecast(
    spark: SparkSession,
    folder: str,
    split_date: Date = "2019-12-01",
    model_path: str | None = None,
) -> DataFrame:
    """Train on photometry before `split_date` and predict the measured magnitude of each later detection."""
    detections, photometry, objects = tables(
        spark, folder, "detections", "photometry", "objects"
    )
    path = _resolve_model_path(spark, model_path)
    is_train = col("obsjd") < midnight_jd(split_date)
    forecast.train(detections.filter(is_train), photometry, objects, path)
    predictions = forecast.with_forecast(detections.filter(~is_train), objects, path)
    return predictions.select("foundid", "objid", "band", "vmag", "predicted_mag")


def lightcurve_families(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Cluster objects by light-curve shape to find unusual comets and asteroids with comet-like activity."""
    objects, *measurements = tables(
        spark, folder, "objects", "detections", "photometry"
    )
    assignments = families.lightcurve_families(
        objects, *measurements, _resolve_model_path(spark, model_path)
    )
    return with_designation(assignments, objects).select(
        "objid", "desg", *assignments.columns[1:]
    )


def _resolve_model_path(spark: SparkSession, path: str | None) -> str:
    return path or create_scratch_folder(spark, "model").path


def _train_and_score(
    examples: DataFrame, feature_cols: Sequence[str], split_date: Date, model_path: str
) -> DataFrame:
    examples = materialize(examples)
    is_train = col("obsjd") < midnight_jd(split_date)
    verdicts.train(examples.filter(is_train), feature_cols, model_path)
    return verdicts.with_probability(examples.filter(~is_train), model_path)
