"""Image features that distinguish a clean cutout of a target from an empty frame, a blend, a streak or a cosmic ray."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from nightsky.functions.pixels import (
    CENTRE,
    DEFAULT_SIDE,
    CutoutBatch,
    to_struct_array,
    cutout_struct,
    double_struct_type,
    nan_median,
)
from nightsky.operators.cutouts import join_detections

FEATURES = (
    "brightness",
    "visibility",
    "off_centre",
    "elongation",
    "spike",
    "neighbour",
    "outskirts",
    "clutter",
    "masked",
)

# Scale factor from median absolute deviation (MAD) to standard deviation for Gaussian noise.
_SIGMA_PER_MAD = 1.4826


def cutout_features(cutouts: DataFrame, detections: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each complete cutout that matches a detection. Values are finite for any image."""
    features_df = join_detections(cutouts, detections).withColumn(
        "features", _compute_features(cutout_struct())
    )
    return features_df.select("foundid", "obsjd", "features.*")


@arrow_udf(double_struct_type(*FEATURES))
def _compute_features(cutout: pa.Array) -> pa.Array:
    pixels, _, dx, dy = CutoutBatch(cutout).around_target(CENTRE)
    distance = np.hypot(dx, dy)
    sky_subtracted = pixels - nan_median(pixels)[:, None]
    noise = np.fmax(_SIGMA_PER_MAD * nan_median(abs(sky_subtracted)), 1e-6)
    snr = np.nan_to_num(sky_subtracted / noise[:, None])
    clipped_snr = np.maximum(snr, 0)

    def log_peak_snr(region: np.ndarray) -> np.ndarray:
        return np.log1p((clipped_snr * region).max(axis=1))

    core_snr = np.maximum(snr.mean(axis=1, where=distance <= 1.5), 0)
    # With offsets as complex numbers, the first moment is the centroid and the second central moment gives elongation.
    offsets = dx + 1j * dy
    weights = clipped_snr * (distance <= 4)
    weights /= weights.sum(axis=1, keepdims=True) + 1e-9
    centroid = (weights * offsets).sum(axis=1)
    weighted_squares = weights * (offsets - centroid[:, None]) ** 2
    is_masked = np.isnan(pixels).any(axis=1, where=distance <= 3)
    return to_struct_array(
        brightness=np.log1p(core_snr),
        visibility=np.tanh(core_snr / 3),
        off_centre=abs(centroid),
        elongation=np.sqrt(
            abs(weighted_squares.sum(axis=1))
            / (abs(weighted_squares).sum(axis=1) + 1e-9)
        )
        * ~is_masked,
        spike=np.tanh(
            _spike_scores(np.where(np.isnan(pixels), np.nan, clipped_snr)).max(
                axis=1, where=distance <= 5, initial=0
            )
        ),
        neighbour=log_peak_snr((distance > 2) & (distance <= 5)) - np.log1p(core_snr),
        outskirts=log_peak_snr(distance > 5),
        clutter=np.log1p(((snr > 3) & (distance > 3)).sum(axis=1)),
        masked=is_masked.astype(np.float64),
    )


def _spike_scores(snr: np.ndarray) -> np.ndarray:
    """Return each pixel's log-scale excess over the mean of its four neighbours, cubed to emphasise cosmic rays."""
    log_snr = np.log(snr + 10).reshape(-1, DEFAULT_SIDE, DEFAULT_SIDE)
    padded = np.pad(log_snr, ((0, 0), (1, 1), (1, 1)), mode="edge")
    neighbour_mean = (
        padded[:, :-2, 1:-1]
        + padded[:, 2:, 1:-1]
        + padded[:, 1:-1, :-2]
        + padded[:, 1:-1, 2:]
    ) / 4
    return np.nan_to_num(log_snr - neighbour_mean).reshape(snr.shape) ** 3
