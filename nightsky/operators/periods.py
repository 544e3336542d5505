"""Estimate rotation periods from unevenly sampled light curves.

The generalized Lomb-Scargle periodogram (Zechmeister and Kuerster, 2009) is a weighted fit of a
constant and a sinusoid at each trial frequency, which needs only sums over the points. Long light
curves are therefore split into chunks and summed in parallel, which bounds the points per task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, expr

from nightsky.functions.criteria import has_distances, reduced_magnitude
from nightsky.functions.pixels import to_record_batch
from nightsky.operators.hot_groups import group_median, join_summary
from nightsky.operators.lightcurves import SERIES_KEY, good_measurements
from nightsky.sources.scratch import materialize

POINTS_PER_CHUNK = 20_000

_RESULT_SCHEMA = "objid bigint, frequency double, power double, sums binary"


@dataclass(frozen=True)
class FrequencyGrid:
    """Trial frequencies in cycles per day, from `lowest` to `highest` inclusive in increments of `step`."""

    lowest: float = 0.5
    highest: float = 12.0
    step: float = 0.002

    def __len__(self) -> int:
        return round((self.highest - self.lowest) / self.step) + 1

    def sums(self, t: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return the sums of w, w y and w y^2, followed by the per-frequency sums of w z, w y z and w z^2.

        Here z = exp(2 pi i f t). Each frequency is decomposed into a coarse and a fine component,
        so each kind of per-frequency sum can be computed as a matrix product.
        """
        n_fine = math.isqrt(len(self)) + 1
        offsets = self.step * np.arange(n_fine)
        coarse, fine = (
            np.exp(2j * np.pi * (np.outer(f, t) % 1))
            for f in (self.lowest + n_fine * offsets, offsets)
        )
        trig_sums = (
            (w * coarse) @ fine.T,
            (w * y * coarse) @ fine.T,
            (w * coarse**2) @ (fine**2).T,
        )
        return np.concatenate(
            [
                [w.sum(), w @ y, w @ y**2],
                *(matrix.ravel()[: len(self)] for matrix in trig_sums),
            ]
        )

    def best(self, sums: np.ndarray) -> tuple[float, float]:
        """Return the peak frequency and its power (fraction of variance explained). Ties go to the lowest frequency."""
        means = sums / sums[0].real
        mean = means[1].real
        variance = means[2].real - means[1].real ** 2
        z, yz, zz = means[3:].reshape(3, -1)
        # Shift the phase so the sine and cosine terms are uncorrelated.
        # A term that is constant at the sampled times contributes no power.
        z_pseudo_variance = zz - z * z
        z_variance = 1 - abs(z) ** 2
        covariance = (yz - mean * z) * np.exp(-0.5j * np.angle(z_pseudo_variance))
        terms = (covariance.real, (z_variance + abs(z_pseudo_variance)) / 2), (
            covariance.imag,
            (z_variance - abs(z_pseudo_variance)) / 2,
        )
        explained_variance = sum(
            term_cov**2 / np.where(term_var > 1e-12, term_var, np.inf)
            for term_cov, term_var in terms
        )
        powers = (
            np.minimum(explained_variance / variance, 1)
            if variance > 0
            else np.zeros(len(self))
        )
        peak_index = int(np.argmax(powers >= powers.max() - 1e-9))
        return round(self.lowest + peak_index * self.step, 12), powers.max()


def estimate_rotation_periods(
    detections: DataFrame,
    photometry: DataFrame,
    frequencies: FrequencyGrid = FrequencyGrid(),
    min_points: int = 20,
    min_nights: int = 5,
    points_per_part: int = POINTS_PER_CHUNK,
) -> DataFrame:
    """Return the best-fit light curve `frequency` and its `power` for each object with enough observations.

    One rotation produces two brightness peaks, so `period_hours` is twice the light curve's period.
    """
    points = materialize(_compute_residuals(detections, photometry))
    object_stats = materialize(
        points.groupBy("objid")
        .agg(
            count("*").alias("n_points"),
            count_distinct("nightid").alias("n_nights"),
            F.min("obsjd").alias("start"),
            F.min("y").alias("lowest"),
        )
        .filter((col("n_points") >= min_points) & (col("n_nights") >= min_nights))
        .withColumn("n_parts", ceil(col("n_points") / points_per_part))
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for objid, n_chunks, chunk in zip(
                batch["objid"].to_pylist(),
                batch["n_parts"].to_pylist(),
                batch["points"],
            ):
                sums = frequencies.sums(
                    *(column.to_numpy() for column in chunk.values.flatten())
                )
                # The sums are much larger than a typical light curve, so emit them only for multi-chunk curves.
                result = (
                    (*frequencies.best(sums), None)
                    if n_chunks == 1
                    else (None, None, sums.tobytes())
                )
                results.append((objid, *result))
            yield to_record_batch(results, _RESULT_SCHEMA)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for objid, chunks in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("objid")
        ):
            sums = sum(np.frombuffer(chunk["sums"], complex) for chunk in chunks)
            yield to_record_batch(
                [(objid, *frequencies.best(sums), None)], _RESULT_SCHEMA
            )

    results = materialize(
        points.join(object_stats, "objid")
        .groupBy("objid", "n_parts", expr("pmod(xxhash64(foundid), n_parts)"))
        # Subtract the minimum so that a constant light curve is exactly 0.
        .agg(
            expr(
                "sort_array(collect_list(struct(obsjd - start AS t, y - lowest AS y, w))) AS points"
            )
        )
        .select("objid", "n_parts", "points")
        .mapInArrow(compute_partial_sums, _RESULT_SCHEMA)
    )
    partial_sums = (
        results.filter("sums IS NOT NULL")
        .repartition("objid")
        .sortWithinPartitions("objid", "sums")
    )
    return (
        results.filter("sums IS NULL")
        .union(partial_sums.mapInArrow(merge_partial_sums, _RESULT_SCHEMA))
        .join(object_stats, "objid")
        .selectExpr(
            "objid", "n_points", "frequency", "48 / frequency AS period_hours", "power"
        )
    )


def _compute_residuals(
    detections: DataFrame, photometry: DataFrame, max_residual_mag: float = 0.5
) -> DataFrame:
    """Return residuals `y` (distance-corrected magnitude minus band median) and weights `w`, excluding outbursts."""
    measurements = good_measurements(
        detections.filter(has_distances()), photometry
    ).withColumn("h", reduced_magnitude())
    measurements = materialize(
        measurements.selectExpr(
            *SERIES_KEY, "foundid", "nightid", "obsjd", "h", "pow(mag_err, -2) AS w"
        )
    )
    residuals = join_summary(
        measurements, group_median(measurements, SERIES_KEY, "h"), SERIES_KEY
    ).selectExpr("*", "h - median AS y")
    return residuals.filter(F.round(F.abs("y"), 6) <= max_residual_mag).drop(
        "band", "h", "median"
    )
