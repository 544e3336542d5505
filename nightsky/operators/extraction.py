"""Extract sources from exposures and cross-match them with the predicted targets.

Only above-threshold pixels are shuffled for labelling. Each fixed-size patch is labelled within
one task, and fragments that touch across patch borders are merged with connected components, so
no task has to hold a whole exposure or an arbitrarily large source.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    floor,
    inline,
)

from nightsky.functions.criteria import filter_complete_images
from nightsky.operators.background import estimate_exposure_background
from nightsky.operators.companions import connected_components
from nightsky.operators.cutouts import TILE_SIDE
from nightsky.sources.scratch import materialize, materialize_in_pixel_batches

_PIXEL_KEY = ["expid", "px", "py"]
_LABELLED_PIXELS_SCHEMA = "array<struct<py: bigint, px: bigint, signal: double, first_x: bigint, first_y: bigint>>"

# Adjacency is symmetric, so four of the eight neighbour offsets cover every pair of pixels.
_NEIGHBOUR_OFFSETS = ((1, 0), (-1, 1), (0, 1), (1, 1))


def build_source_catalog(
    tiles: DataFrame,
    detections: DataFrame,
    sigmas: float = 3.0,
    min_pixels: int = 3,
    patch_px: int = 512,
) -> DataFrame:
    """Return one row per source: at least `min_pixels` connected pixels `sigmas` above the exposure's sky level.

    Each row has the peak pixel (`peak_x`, `peak_y`), pixel count, `flux` and flux-weighted centroid.
    A detection matches the source that contains its nearest pixel. `n_targets` counts the distinct
    matched objects and `foundid` is the lowest matched id. `patch_px` bounds the work per task and
    does not affect the result.
    """
    pixels = _merge_fragments(
        materialize_in_pixel_batches(
            _label_fragments(threshold_pixels(tiles, sigmas), patch_px)
        ),
        patch_px,
    )
    detection_pixels = detections.selectExpr(
        "expid", "floor(x + 0.5D) AS px", "floor(y + 0.5D) AS py", "objid", "foundid"
    )
    matched_targets = (
        detection_pixels.join(pixels, _PIXEL_KEY)
        .groupBy("source")
        .agg(
            count_distinct("objid").alias("n_targets"),
            F.min("foundid").alias("foundid"),
        )
    )
    return (
        pixels.groupBy("source")
        .agg(
            expr("min(struct(-signal AS rank, py, px)) AS peak"),
            count("*").alias("n_pixels"),
            F.sum("signal").alias("flux"),
            *(expr(f"sum(signal * p{axis}) / sum(signal) AS {axis}") for axis in "xy"),
        )
        .filter(col("n_pixels") >= min_pixels)
        .join(matched_targets, "source", "left")
        .selectExpr(
            "source.expid",
            *(f"int(peak.p{axis}) AS peak_{axis}" for axis in "xy"),
            *(
                "n_pixels",
                "flux",
                "x",
                "y",
                "coalesce(n_targets, 0) AS n_targets",
                "foundid",
            ),
        )
    )


def threshold_pixels(tiles: DataFrame, sigmas: float) -> DataFrame:
    """Return the position (`px`, `py`) and sky-subtracted `signal` of each above-threshold pixel.

    Duplicate tiles produce duplicate rows.
    """
    return (
        filter_complete_images(tiles)
        .join(materialize(estimate_exposure_background(tiles)), "expid")
        .selectExpr("*", "posexplode(pixels) AS (index, value)")
        .filter(col("value") - col("sky") > sigmas * col("noise") + 1e-6)
        .selectExpr(
            "expid",
            f"{TILE_SIDE}L * tile_x + index % width AS px",
            f"{TILE_SIDE}L * tile_y + index DIV width AS py",
            "value - sky AS signal",
        )
    )


def _label_fragments(pixels: DataFrame, patch_px: int) -> DataFrame:
    """Deduplicate pixels and add `fragment`, the first pixel of their connected component within the patch."""
    patches = pixels.groupBy(
        "expid", *(floor(col(axis) / patch_px) for axis in ("px", "py"))
    )
    return (
        patches.agg(expr("sort_array(collect_set(struct(py, px, signal))) AS lit"))
        .select(
            "expid",
            inline(arrow_udf(_label_patch_components, _LABELLED_PIXELS_SCHEMA)("lit")),
        )
        .selectExpr(
            *_PIXEL_KEY, "signal", "struct(expid, first_x, first_y) AS fragment"
        )
    )


def _label_patch_components(patches: pa.Array) -> pa.Array:
    """Label connected components in a batch of sorted patches, using vectorized union-find with pointer jumping."""
    pixels = patches.flatten()
    patch_idx = patches.value_parent_indices().to_numpy()
    x = pixels.field("px").to_numpy()
    y = pixels.field("py").to_numpy()
    patch_start = np.searchsorted(patch_idx, patch_idx)
    dx, dy = x - x[patch_start], y - y[patch_start]
    stride = 2 * max(abs(dx).max(), dy.max()) + 3
    pixel_keys = (patch_idx * stride + dy) * stride + dx
    neighbour_keys = np.concatenate(
        [
            pixel_keys + y_offset * stride + x_offset
            for x_offset, y_offset in _NEIGHBOUR_OFFSETS
        ]
    )
    neighbour_idx = np.searchsorted(pixel_keys, neighbour_keys).clip(
        max=len(pixel_keys) - 1
    )
    has_neighbour = pixel_keys[neighbour_idx] == neighbour_keys
    src = np.tile(np.arange(len(pixel_keys)), len(_NEIGHBOUR_OFFSETS))[has_neighbour]
    dst = neighbour_idx[has_neighbour]
    roots = np.arange(len(pixel_keys))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    labelled = pa.StructArray.from_arrays(
        [*pixels.flatten(), x[roots], y[roots]],
        [*pixels.type.names, "first_x", "first_y"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(patch_idx, np.arange(len(patches) + 1)), labelled
    )


def _merge_fragments(pixels: DataFrame, patch_px: int) -> DataFrame:
    """Add `source`, the representative fragment of each pixel's connected component across patches."""
    border_pixels = pixels.filter(
        f"pmod(px + 1, {patch_px}) < 2 OR pmod(py + 1, {patch_px}) < 2"
    )
    neighbours_sql = ", ".join(
        f"px + {x_offset}, py + {y_offset}" for x_offset, y_offset in _NEIGHBOUR_OFFSETS
    )
    edges = materialize(
        border_pixels.selectExpr(
            "expid",
            "fragment AS a",
            f"stack({len(_NEIGHBOUR_OFFSETS)}, {neighbours_sql}) AS (px, py)",
        )
        .join(border_pixels.withColumnRenamed("fragment", "b"), _PIXEL_KEY)
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "fragment")
    return pixels.join(components, "fragment", "left").withColumn(
        "source", coalesce("component", "fragment")
    )
