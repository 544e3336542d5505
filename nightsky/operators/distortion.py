"""Flux-conserving alignment that corrects each camera's optical distortion.

A source recorded at position p, r pixels from the camera's optical axis a, has the true position
a + (p - a)(1 + k1 r^2 + k2 r^4). Only raw cutouts have this distortion; all other images are free of it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, count, expr, isnotnull

from nightsky.functions.criteria import is_well_located, filter_complete_images
from nightsky.functions.pixels import (
    IMAGE_TYPE,
    N_PIXELS,
    DEFAULT_SIDE,
    CutoutBatch,
    to_float_array,
    to_image_array,
    cutout_struct,
    iter_row_slices,
)
from nightsky.operators.cutouts import centroid_offsets
from nightsky.operators.hot_groups import join_summary
from nightsky.sources.schemas import STACK_KEY
from nightsky.sources.scratch import materialize, materialize_in_pixel_batches

# Error of a good centroid, in pixels. The stored coefficients may be off by about a pixel at the edge.
_CENTROID_ERROR = 0.1
_IMAGES_PER_BATCH = 128
# Maximum number of detector pixels spanned by an output pixel's edge in a typical image.
_TYPICAL_EDGE_PX = 2


def fit_distortions(
    raw_cutouts: DataFrame,
    detections: DataFrame,
    exposure_cameras: DataFrame,
    cameras: DataFrame,
    max_arcsec: float = 5.0,
    n_iterations: int = 3,
) -> DataFrame:
    """Return `cameras` with `k1` and `k2` fitted to the centroids of `n_targets` precisely predicted targets.

    Uses iteratively reweighted least squares: targets far from the previous fit are downweighted, which
    limits the influence of stars and blends. A camera with few targets stays close to its stored
    coefficients, or to 0 if it has none.
    """
    well_located = detections.filter(is_well_located(max_arcsec)).select(
        "foundid", "expid", "x", "y"
    )
    cameras = cameras.fillna(0.0, ["k1", "k2"])
    # Materialize, or the filter on `r` would recompute every centroid in a second Python worker.
    centroids = materialize_in_pixel_batches(
        centroid_offsets(
            _with_target_position(raw_cutouts.join(well_located, "foundid"))
        )
    )
    points = materialize(
        centroids.join(exposure_cameras.distinct().join(cameras, "cameraid"), "expid")
        .selectExpr(
            "*",
            *(
                f"origin_{axis} + centre_{axis} - axis_{axis} AS u_{axis}"
                for axis in "xy"
            ),
        )
        .selectExpr(
            "*",
            "hypot(u_x, u_y) AS r",
            *(f"target_{axis} - centre_{axis} AS d_{axis}" for axis in "xy"),
        )
        .filter("r > 0")
        .selectExpr(
            "cameraid",
            "pow(r, 3) AS a",
            "pow(r, 5) AS b",
            "(d_x * u_x + d_y * u_y) / r - k1 * pow(r, 3) - k2 * pow(r, 5) AS outward",
            "(d_x * u_y - d_y * u_x) / r AS sideways",
        )
    )
    corrections = cameras.selectExpr("cameraid", "0D AS dk1", "0D AS dk2")
    for _ in range(n_iterations):
        corrections = _reweighted_fit(join_summary(points, corrections, ["cameraid"]))
    coefficient_exprs = (f"k{n} + coalesce(dk{n}, 0) AS k{n}" for n in "12")
    return cameras.join(corrections, "cameraid", "left").selectExpr(
        "cameraid",
        "axis_x",
        "axis_y",
        *coefficient_exprs,
        "coalesce(n_targets, 0) AS n_targets",
    )


def _reweighted_fit(points: DataFrame) -> DataFrame:
    """Solve outward = dk1 * a + dk2 * b for each camera by damped, weighted least squares."""
    variance = _CENTROID_ERROR**2
    weight_sql = f"pow(1 + (pow(outward - dk1 * a - dk2 * b, 2) + pow(sideways, 2)) / {4 * variance}D, -2) AS w"
    sum_exprs = [
        f"sum(w * {term} * {term}) + {variance}D * max({term} * {term}) AS {term}{term}"
        for term in "ab"
    ]
    sum_exprs += [
        "sum(w * a * b) AS ab",
        "sum(w * a * outward) AS ay",
        "sum(w * b * outward) AS by",
    ]
    return (
        points.selectExpr("*", weight_sql)
        .groupBy("cameraid")
        .agg(*map(expr, sum_exprs), count("*").alias("n_targets"))
        .selectExpr(
            "cameraid",
            "try_divide(bb * ay - ab * by, aa * bb - ab * ab) AS dk1",
            "try_divide(aa * by - ab * ay, aa * bb - ab * ab) AS dk2",
            "n_targets",
        )
    )


def _with_target_position(raw_cutouts: DataFrame) -> DataFrame:
    return raw_cutouts.withColumns(
        {f"target_{axis}": expr(f"{axis} - origin_{axis}") for axis in "xy"}
    )


def undistorted_images(
    cutouts: DataFrame,
    raw_cutouts: DataFrame,
    detections: DataFrame,
    exposures: DataFrame,
    exposure_cameras: DataFrame,
    cameras: DataFrame,
) -> DataFrame:
    """Reproject each complete cutout, raw (`is_raw`) or not, onto a target-centred sky grid with the Sun to the right.

    Each output pixel holds exactly the counts within its footprint on the detector, and is null if
    part of that footprint is masked or outside the cutout. The footprint accounts for the change in scale
    and north direction away from the exposure's centre and, for raw cutouts, the camera's distortion.
    If the exposure or the camera is unknown, the corresponding correction is skipped.
    """
    images = (
        filter_complete_images(cutouts)
        .drop("nightid")
        .unionByName(filter_complete_images(raw_cutouts), allowMissingColumns=True)
    )
    geometry = expr(
        """struct(
            radians(sun_pa_deg) AS sun, coalesce(radians(field_dec), 0) AS dec,
            coalesce(x - (side_px - 1) / 2, 0) AS u_x, coalesce(y - (side_px - 1) / 2, 0) AS u_y,
            greatest(radians(2 * half_deg / side_px), 1e-7) AS scale,
            coalesce(x - axis_x, 0) AS a_x, coalesce(y - axis_y, 0) AS a_y,
            coalesce(k1 * int(is_raw), 0) AS k1, coalesce(k2 * int(is_raw), 0) AS k2)"""
    )
    target_columns = {
        f"target_{axis}": expr(f"coalesce({axis} - origin_{axis}, target_{axis})")
        for axis in "xy"
    }
    enriched_detections = (
        detections.filter("sun_pa_deg IS NOT NULL")
        .join(images, "foundid", "left_semi")
        .join(
            exposures.selectExpr(
                "expid", "half_deg", "side_px", "dec_deg AS field_dec"
            ),
            "expid",
            "left",
        )
        .join(exposure_cameras.distinct().join(cameras, "cameraid"), "expid", "left")
    )
    return (
        images.join(enriched_detections, "foundid")
        .withColumns(target_columns | {"is_raw": isnotnull("origin_x")})
        .select(
            "foundid",
            "is_raw",
            *STACK_KEY,
            _resample(cutout_struct(), geometry).alias("pixels"),
        )
    )


@arrow_udf(IMAGE_TYPE)
def _resample(cutout: pa.Array, geometry: pa.Array) -> pa.Array:
    n_values = np.maximum(cutout.field("pixels").value_lengths().to_numpy(), N_PIXELS)
    return pa.concat_arrays(
        [
            _resample_slice(cutout[rows], geometry[rows])
            for rows in iter_row_slices(n_values)
        ]
    )


def _resample_slice(cutout: pa.Array, geometry: pa.Array) -> pa.Array:
    cutouts = CutoutBatch(cutout)
    fields = {
        field.name: to_float_array(geometry.field(field.name))[:, None, None]
        for field in geometry.type
    }
    resampled = np.empty((len(cutout), N_PIXELS))
    for rows, images in cutouts.by_shape(_IMAGES_PER_BATCH):
        dx, dy = _pixel_corners(
            **{name: values[rows] for name, values in fields.items()}
        )
        x = cutouts.x[rows, None] + dx
        y = cutouts.y[rows, None] + dy
        # Pad with NaN so that everything outside the cutout is treated as masked.
        images = np.pad(images, ((0, 0), (1, 1), (1, 1)), constant_values=np.nan)
        counts, masked_area = _integrate_over_mesh(
            np.stack([np.nan_to_num(images), np.isnan(images)]), x + 1.5, y + 1.5
        )
        resampled[rows] = np.where(abs(masked_area) > 1e-6, np.nan, counts).reshape(
            -1, N_PIXELS
        )
    return to_image_array(resampled)


def _pixel_corners(
    sun, dec, u_x, u_y, scale, a_x, a_y, k1, k2
) -> tuple[np.ndarray, np.ndarray]:
    """Return the detector coordinates of the output pixel corners, relative to the predicted position."""
    v, u = np.indices((DEFAULT_SIDE + 1, DEFAULT_SIDE + 1)) - DEFAULT_SIDE / 2
    east = scale * (u * np.sin(sun) + v * np.cos(sun))
    north = scale * (u * np.cos(sun) - v * np.sin(sun))
    # Compute the target's direction in a frame where the exposure's centre is at longitude 0.
    xi, eta = -scale * u_x, scale * u_y
    target_dir_x = np.cos(dec) - eta * np.sin(dec)
    lon = np.arctan2(xi, target_dir_x)
    lat = np.arctan2(np.sin(dec) + eta * np.cos(dec), np.hypot(xi, target_dir_x))
    equatorial = np.cos(lat) - north * np.sin(lat)
    p_x = equatorial * np.cos(lon) - east * np.sin(lon)
    p_y = equatorial * np.sin(lon) + east * np.cos(lon)
    p_z = np.sin(lat) + north * np.cos(lat)
    depth = scale * (p_x * np.cos(dec) + p_z * np.sin(dec))
    x = a_x - u_x - p_y / depth
    y = a_y - u_y + (p_z * np.cos(dec) - p_x * np.sin(dec)) / depth
    # Invert the distortion with Newton's method, solving for each corner's ratio of recorded to true radius.
    radius_ratio = np.ones_like(x)
    for _ in range(5):
        r2 = radius_ratio**2 * (x * x + y * y)
        error = radius_ratio * (1 + k1 * r2 + k2 * r2**2) - 1
        derivative = 1 + 3 * k1 * r2 + 5 * k2 * r2**2
        radius_ratio = np.clip(
            radius_ratio - error / np.maximum(derivative, 0.1), 0.5, 2
        )
    return x * radius_ratio - a_x, y * radius_ratio - a_y


def _integrate_over_mesh(
    layers: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Integrate each layer of images exactly over the cells of a mesh. Pixel i spans [i, i + 1).

    By Green's theorem, this equals the line integral of the row-wise cumulative sums along a cell's boundary.
    Shared edges contribute to adjacent cells with opposite signs, so flux is conserved.
    """
    _, n_images, height, width = layers.shape
    # Every edge gets as many breakpoints as the longest, so split the batch to isolate highly stretched meshes.
    max_edge_px = max(
        abs(np.diff(corners, axis=axis)).max() for corners in (x, y) for axis in (1, 2)
    )
    if n_images > 1 and n_images * max_edge_px > _IMAGES_PER_BATCH * _TYPICAL_EDGE_PX:
        halves = (slice(n_images // 2), slice(n_images // 2, n_images))
        return np.concatenate(
            [
                _integrate_over_mesh(layers[:, half], x[half], y[half])
                for half in halves
            ],
            axis=1,
        )
    values = layers.reshape(len(layers), -1)
    prefix_sums = (np.cumsum(layers, axis=-1) - layers).reshape(len(layers), -1)
    image_offsets = (np.arange(n_images) * height * width)[:, None, None, None]

    def integrate_edges(
        x0: np.ndarray, y0: np.ndarray, dx: np.ndarray, dy: np.ndarray
    ) -> np.ndarray:
        x0, y0, dx, dy = (array[..., None] for array in (x0, y0, dx, dy))
        steps = np.arange(np.ceil(max(abs(dx).max(), abs(dy).max())))
        breakpoints = [np.zeros_like(x0), np.ones_like(x0)]
        for start, length in ((x0, dx), (y0, dy)):
            grid_lines = np.ceil(np.minimum(start, start + length)) + steps
            breakpoints.append(
                np.clip((grid_lines - start) / np.where(length == 0, 1, length), 0, 1)
            )
        breakpoints = np.sort(np.concatenate(breakpoints, axis=-1))
        # Between consecutive breakpoints an edge stays inside one pixel, where the cumulative sum is linear.
        midpoints = (breakpoints[..., 1:] + breakpoints[..., :-1]) / 2
        mid_x = x0 + midpoints * dx
        mid_y = y0 + midpoints * dy
        column = np.clip(mid_x, 0, width - 1).astype(np.int64)
        pixel_index = (
            image_offsets
            + np.clip(mid_y, 0, height - 1).astype(np.int64) * width
            + column
        )
        cumulative_sums = (
            prefix_sums[:, pixel_index] + (mid_x - column) * values[:, pixel_index]
        )
        return (cumulative_sums * (np.diff(breakpoints) * dy)).sum(axis=-1)

    horizontal_integrals = integrate_edges(
        x[:, :, :-1], y[:, :, :-1], np.diff(x, axis=2), np.diff(y, axis=2)
    )
    vertical_integrals = integrate_edges(
        x[:, :-1], y[:, :-1], np.diff(x, axis=1), np.diff(y, axis=1)
    )
    return np.diff(vertical_integrals, axis=-1) - np.diff(horizontal_integrals, axis=-2)
