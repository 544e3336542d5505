"""Clustering objects by the shape of their light curves."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    expr,
    lag,
    lit,
    regr_slope,
    sqrt,
    stddev,
    zip_with,
)

from nightsky.functions.criteria import has_distances, reduced_magnitude
from nightsky.functions.dates import utc_day
from nightsky.operators.lightcurves import good_measurements
from nightsky.operators.lookups import with_comet_flag
from nightsky.sources.scratch import materialize

# Maps each light curve feature to the SQL expression that normalises its range for clustering.
SHAPE_TRANSFORMS = {
    "amplitude": "ln(amplitude + 0.02D)",
    "trend": "asinh(100 * trend)",
    "flare": "flare / (amplitude + 0.02D)",
    "smoothness": "smoothness",
}


def lightcurve_shapes(detections: DataFrame, photometry: DataFrame) -> DataFrame:
    """Compute shape features of each object's distance-corrected light curve, with per-band means subtracted.

    `amplitude` is the standard deviation, `trend` the slope per day and `flare` the maximum
    brightening, all in magnitudes. `smoothness` is near 0 for noise and near 1 for a steady change.
    """
    series_window = Window.partitionBy("objid", "band")
    day_window = Window.partitionBy("objid").orderBy("day")
    return (
        good_measurements(detections.filter(has_distances()), photometry)
        .groupBy("objid", "band", utc_day("obsjd").alias("day"))
        .agg(avg(reduced_magnitude()).alias("h"))
        # Daily aggregation bounds the row count per object, and all later steps reuse this shuffle.
        .repartition("objid")
        .withColumn("change", col("h") - avg("h").over(series_window))
        .groupBy("objid", "day")
        .agg(avg("change").alias("change"))
        .withColumn("step", col("change") - lag("change").over(day_window))
        .groupBy("objid")
        .agg(
            count("*").alias("n_dates"),
            stddev("change").alias("amplitude"),
            regr_slope("change", "day").alias("trend"),
            expr("-min(change) AS flare"),
            expr(
                "coalesce(1 - try_divide(avg(step * step), 2 * variance(change)), 0) AS smoothness"
            ),
        )
    )


def train(shapes: DataFrame, path: str, n_families: int = 6, seed: int = 0) -> None:
    """Fit k-means and an `is_comet` classifier on the standardised features and save both to the new directory `path`."""
    stages = [
        VectorAssembler(
            inputCols=[f"even_{name}" for name in SHAPE_TRANSFORMS], outputCol="shape"
        ),
        StandardScaler(inputCol="shape", outputCol="features", withMean=True),
        LogisticRegression(
            labelCol="label", predictionCol="", regParam=0.01, maxIter=15
        ),
        # The default block solver fails when there are fewer rows than clusters.
        KMeans(k=n_families, seed=seed, tol=0.01, solver="row"),
    ]
    Pipeline(stages=stages).fit(
        _transform_shape_features(shapes).selectExpr("*", "double(is_comet) AS label")
    ).save(path)


def with_family(shapes: DataFrame, path: str) -> DataFrame:
    """Add `family`, the cluster number by ascending amplitude, and `oddness`, the distance to its centroid.

    Also adds `comet_score`, the predicted probability that the object is a comet given its light curve.
    """
    model = PipelineModel.load(path)
    centroids = np.array(model.stages[-1].clusterCenters())
    family_ids = lit((centroids[:, 0].argsort().argsort() + 1).tolist())
    centroid = array(*map(lit, centroids.tolist()))[col("prediction")]
    squared_diffs = zip_with(
        vector_to_array("features"), centroid, lambda value, mean: (value - mean) ** 2
    )
    centroid_distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return model.transform(_transform_shape_features(shapes)).select(
        *shapes.columns,
        family_ids[col("prediction")].alias("family"),
        centroid_distance.alias("oddness"),
        (1 - vector_to_array("probability")[0]).alias("comet_score"),
    )


def lightcurve_families(
    objects: DataFrame,
    detections: DataFrame,
    photometry: DataFrame,
    path: str,
    min_dates: int = 5,
    min_score: float = 0.8,
) -> DataFrame:
    """Train a model at `path` and return every known or measured object with its `family` and `comet_score`.

    Both are null for objects measured on fewer than `min_dates` dates. Objects not designated as comets
    are flagged `behaves_like_comet` if they score at least `min_score`; review those in score order.
    """
    shapes = objects.select("objid").join(
        lightcurve_shapes(detections, photometry), "objid", "full"
    )
    shapes = materialize(with_comet_flag(shapes.fillna({"n_dates": 0}), objects))
    has_enough_dates = col("n_dates") >= max(min_dates, 2)
    null_columns = (
        "int(NULL) AS family",
        "double(NULL) AS oddness",
        "double(NULL) AS comet_score",
    )
    result = shapes.filter(~has_enough_dates).selectExpr("*", *null_columns)
    if not shapes.filter(has_enough_dates).isEmpty():
        train(shapes.filter(has_enough_dates), path)
        result = result.unionByName(with_family(shapes.filter(has_enough_dates), path))
    return result.withColumn(
        "behaves_like_comet",
        expr(f"(NOT is_comet AND comet_score >= {min_score}) IS TRUE"),
    )


def _transform_shape_features(shapes: DataFrame) -> DataFrame:
    return shapes.selectExpr(
        "*", *(f"{sql} AS even_{name}" for name, sql in SHAPE_TRANSFORMS.items())
    )
