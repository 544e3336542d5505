"""Sigma-clipped linear regression per group: fit, permanently reject outliers, and refit until convergence.

Normal-sized groups are collected once and iterated within a single task. Groups too large for that
are iterated across the cluster using only aggregates. Both paths give the same result.
"""

import itertools
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from nightsky.functions.pixels import (
    to_float_array,
    to_struct_array,
    double_struct_type,
)
from nightsky.operators.hot_groups import HotGroups
from nightsky.sources.scratch import materialize

# Maximum number of values a task collects for one group (8 MB including their times).
MAX_VALUES_PER_TASK = 1 << 19

# Tolerance so that values exactly on the threshold are kept despite floating-point rounding.
_ROUNDING_FACTOR = 1 + 1e-12
_FIT_COLUMNS = ("n_points", "n_kept", "mean", "slope", "rms", "n_passes")


def fit_sigma_clipped_line(
    points: DataFrame,
    keys: Sequence[str],
    hot_groups: HotGroups | None,
    sigmas: float,
    floor: float = 0.0,
) -> DataFrame:
    """Fit a sigma-clipped least-squares line of value `y` against time `t` for each group.

    `hot_groups` identifies the groups too large to collect in one task. A point is rejected if its
    residual exceeds both `floor` and `sigmas` times the RMS residual.

    Returns `n_points`, `n_kept`, `mean`, `slope`, `rms` and `n_passes`, the number of passes that rejected a point.
    """
    keys = list(keys)
    sigmas = sigmas * _ROUNDING_FACTOR
    fits = _fit_in_task(
        hot_groups.without(points) if hot_groups else points, keys, sigmas, floor
    )
    if hot_groups:
        fits = fits.unionByName(
            _fit_distributed(hot_groups.only(points), keys, sigmas, floor)
        )
    return fits.selectExpr(
        *keys,
        *(
            f"bigint({name}) AS {name}" if name.startswith("n_") else name
            for name in _FIT_COLUMNS
        ),
    )


def _fit_in_task(
    points: DataFrame, keys: list[str], sigmas: float, floor: float
) -> DataFrame:
    @arrow_udf(double_struct_type(*_FIT_COLUMNS))
    def fit_series(series: pa.Array) -> pa.Array:
        values, times = (to_float_array(series.flatten().field(name)) for name in "yt")
        return to_struct_array(
            **_sigma_clip_groups(
                len(series),
                sigmas,
                floor,
                series.value_parent_indices().to_numpy(),
                values,
                times,
            )
        )

    collected = points.groupBy(*keys).agg(
        collect_list(struct("t", "y")).alias("series")
    )
    return collected.select(*keys, fit_series("series").alias("fit")).select(
        *keys, "fit.*"
    )


def _sigma_clip_groups(
    n_groups: int,
    sigmas: float,
    floor: float,
    group_ids: np.ndarray,
    values: np.ndarray,
    times: np.ndarray,
) -> dict[str, np.ndarray]:
    """Sigma-clip all groups of a batch in vectorised form, dropping each from the arrays once it converges."""
    fit = {name: np.zeros(n_groups) for name in _FIT_COLUMNS}
    fit["n_points"] += np.bincount(group_ids, minlength=n_groups)
    active_mask = np.ones(len(group_ids), bool)
    while active_mask.any():
        group_ids = group_ids[active_mask]
        values = values[active_mask]
        times = times[active_mask]
        starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        active_groups = group_ids[starts]
        counts = np.diff(starts, append=len(group_ids))
        fit["n_kept"][active_groups] = counts
        fit["mean"][active_groups], residuals = _centre_by_group(values, starts, counts)
        _, dt = _centre_by_group(times, starts, counts)
        sum_dt_sq = np.add.reduceat(dt**2, starts)
        fit["slope"][active_groups] = np.add.reduceat(
            dt * residuals, starts
        ) / np.where(sum_dt_sq > 0, sum_dt_sq, 1)
        residuals -= fit["slope"][group_ids] * dt
        fit["rms"][active_groups] = np.sqrt(
            np.add.reduceat(residuals**2, starts) / counts
        )
        is_outlier = abs(residuals) > np.maximum(
            sigmas * fit["rms"][active_groups], floor
        ).repeat(counts)
        has_outliers = np.logical_or.reduceat(is_outlier, starts)
        fit["n_passes"][active_groups] += has_outliers
        active_mask = has_outliers.repeat(counts) & ~is_outlier
    return fit


def _centre_by_group(
    samples: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's mean and each sample's deviation from it, which is exactly 0 for a constant group."""
    shifted = samples - samples[starts].repeat(counts)
    means = np.add.reduceat(shifted, starts) / counts
    return samples[starts] + means, shifted - means.repeat(counts)


def _fit_distributed(
    points: DataFrame, keys: list[str], sigmas: float, floor: float
) -> DataFrame:
    """Fit using distributed aggregates. Each pass appends the inlier band around its fit to `bands`.

    The points are materialized once, with duplicates collapsed into weighted rows.
    """
    points = materialize(points.groupBy(*keys, "t", "y").agg(count("*").alias("w")))
    unconverged = materialize(
        points.groupBy(*keys).agg(
            F.sum("w").alias("n_points"),
            expr(
                "array(struct(0D AS t0, 0D AS y0, 0D AS slope, double('Infinity') AS allowed)) AS bands"
            ),
            F.min("t").alias("t0"),
            F.min("y").alias("y0"),
        )
    )
    updated_bands = expr("array_append(bands, struct(t0, y0, slope, allowed))")
    converged = []
    for n_passes in itertools.count():
        lines = materialize(_refit(points, unconverged, keys))
        fits = materialize(_residual_stats(points, lines, keys).join(lines, keys))
        fits = fits.withColumn("allowed", greatest(sigmas * col("rms"), lit(floor)))
        converged.append(
            fits.filter("worst <= allowed").selectExpr(
                "*", "y0 AS mean", f"{n_passes} AS n_passes"
            )
        )
        unconverged = fits.filter("worst > allowed").withColumn("bands", updated_bands)
        if unconverged.isEmpty():
            return reduce(
                DataFrame.unionByName,
                (df.select(*keys, *_FIT_COLUMNS) for df in converged),
            )


def _filter_inliers(points: DataFrame, fits: DataFrame, keys: list[str]) -> DataFrame:
    within_band_sql = "abs(y - band.y0 - band.slope * (t - band.t0)) <= band.allowed"
    return points.join(fits, keys).filter(f"forall(bands, band -> {within_band_sql})")


def _weighted_mean(sql: str) -> Column:
    return expr(f"sum(w * {sql}) / sum(w)")


def _refit(points: DataFrame, fits: DataFrame, keys: list[str]) -> DataFrame:
    """Fit a line to each group's inliers and return its `slope` and centroid (`t0`, `y0`)."""
    covariance, variance = (
        _weighted_mean(f"dt * {column}") - _weighted_mean("dt") * _weighted_mean(column)
        for column in ("dy", "dt")
    )
    slope = when(F.min("t") < F.max("t"), try_divide(covariance, variance))
    return (
        # Sum relative to the previous centroid to avoid catastrophic cancellation.
        _filter_inliers(points, fits, keys)
        .selectExpr("*", "t - t0 AS dt", "y - y0 AS dy")
        .groupBy(*keys)
        .agg(
            first("n_points").alias("n_points"),
            first("bands").alias("bands"),
            (first("t0") + _weighted_mean("dt")).alias("t0"),
            (first("y0") + _weighted_mean("dy")).alias("y0"),
            coalesce(slope, lit(0.0)).alias("slope"),
        )
    )


def _residual_stats(points: DataFrame, lines: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each group's inlier count, RMS residual and maximum absolute residual (`worst`)."""
    return (
        _filter_inliers(points, lines, keys)
        .selectExpr("*", "abs(y - y0 - slope * (t - t0)) AS residual")
        .groupBy(*keys)
        .agg(
            F.sum("w").alias("n_kept"),
            sqrt(_weighted_mean("residual * residual")).alias("rms"),
            F.max("residual").alias("worst"),
        )
    )
