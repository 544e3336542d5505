"""Image cutouts around detections: extraction from tiles, alignment and target centroiding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, expr, lit

from nightsky.functions.criteria import filter_complete_images
from nightsky.functions.pixels import (
    DEFAULT_SIDE,
    cutout_struct,
    mosaic,
    align_to_sun_udf,
    make_windowed_centroid_udf,
)
from nightsky.operators.grid import with_covered_cells
from nightsky.operators.hot_groups import join_summary
from nightsky.operators.lookups import prefilter_by_bitmap
from nightsky.sources.schemas import IS_COMPLETE_IMAGE_SQL, STACK_KEY

TILE_SIDE = 16

_TILE_HASH_SQL = "xxhash64(bigint(expid), bigint(tile_x), bigint(tile_y))"


def summarize_landed_exposures(tiles: DataFrame) -> DataFrame:
    """Return each exposure that has tiles, with a hash of its tile coordinates and its partition `dates`.

    Does not read pixel data.
    """
    tiles_hash = expr("sum(bigint(hash(tile_x, tile_y))) AS tiles_hash")
    return tiles.groupBy("expid").agg(
        tiles_hash, collect_set("night_date").alias("dates")
    )


def count_failed_downloads(tiles: DataFrame) -> DataFrame:
    """Count the incomplete tiles per exposure as `n_failed`, omitting exposures that have none."""
    return (
        tiles.filter(f"NOT {IS_COMPLETE_IMAGE_SQL}")
        .groupBy("expid")
        .agg(count("*").alias("n_failed"))
    )


def with_angular_side(
    detections: DataFrame, exposures: DataFrame, arcmin: float
) -> DataFrame:
    """Add `side`, the odd size in pixels closest to `arcmin`, keeping only detections on a known exposure."""
    side_sql = f"int(2 * floor({float(arcmin)!r}D * side_px / (240 * half_deg) + 0.5D) + 1) AS side"
    valid_exposures = exposures.filter("half_deg > 0 AND side_px > 0").join(
        detections, "expid", "left_semi"
    )
    return detections.join(valid_exposures.selectExpr("expid", side_sql), "expid")


def with_default_side(df: DataFrame) -> DataFrame:
    """Set `side` to `DEFAULT_SIDE` where it is null or the column is missing."""
    return (
        df.fillna({"side": DEFAULT_SIDE})
        if "side" in df.columns
        else df.withColumn("side", lit(DEFAULT_SIDE))
    )


def extract_cutouts(detections: DataFrame, tiles: DataFrame) -> DataFrame:
    """Extract a cutout of any odd `side` around each detection whose exposure has a complete tile.

    Pixels not covered by a tile are null, or fall back to the `earlier` column, a previous cutout of the
    same size. Each cutout collects only the tile rows that it overlaps, never a whole exposure. Tiles
    that overlap no cutout are filtered out at scan time.
    """
    tiles = filter_complete_images(tiles)
    origin_exprs = (f"floor({axis} + 0.5D) - side DIV 2 AS {axis}0" for axis in "xy")
    boxes = with_default_side(detections).selectExpr("*", *origin_exprs)
    available_boxes = join_summary(boxes, tiles.select("expid").distinct(), ["expid"])
    bounds = {f"tile_{axis}": (f"{axis}0", f"{axis}0 + side - 1") for axis in "xy"}
    overlap_sql = (
        "slice(pixels, greatest(-y, 0) * width + 1, (side - greatest(y, 0)) * width)"
    )
    required_tiles = with_covered_cells(
        boxes.select("foundid", "expid", "side", "x0", "y0"), bounds, str(TILE_SIDE)
    )
    tile_slices = (
        required_tiles.join(
            prefilter_by_bitmap(tiles, required_tiles, _TILE_HASH_SQL),
            ["expid", "tile_x", "tile_y"],
        )
        .selectExpr(
            "*",
            *(f"int(tile_{axis} * {TILE_SIDE} - {axis}0) AS {axis}" for axis in "xy"),
        )
        .groupBy("foundid")
        .agg(
            expr(
                f"collect_set(struct(x, greatest(y, 0) AS y, width, {overlap_sql} AS pixels)) AS pieces"
            )
        )
    )
    fallback_sql = "earlier" if "earlier" in detections.columns else "NULL"
    base_layer_sql = f"struct(0 AS x, 0 AS y, side AS width, coalesce({fallback_sql}, CAST(array() AS array<float>)) AS pixels)"
    return available_boxes.join(tile_slices, "foundid", "left").select(
        "foundid",
        "nightid",
        *(expr(f"{axis} - {axis}0 AS target_{axis}") for axis in "xy"),
        *(col("side").alias(name) for name in ("width", "height", "side")),
        mosaic(
            expr(f"concat(array({base_layer_sql}), coalesce(pieces, array()))"), "side"
        ).alias("pixels"),
    )


def join_detections(cutouts: DataFrame, detections: DataFrame) -> DataFrame:
    """Join complete cutouts to their detections, taking `nightid` from the detection."""
    return filter_complete_images(cutouts).drop("nightid").join(detections, "foundid")


def sun_aligned_images(cutouts: DataFrame, detections: DataFrame) -> DataFrame:
    """Resample each cutout to its `side`, with the target centred and the Sun to the right.

    The output is clustered by night. The shuffle runs before resampling because the cutouts are at
    most half the size of the aligned images.
    """
    joined = join_detections(
        with_default_side(cutouts), detections.filter("sun_pa_deg IS NOT NULL")
    )
    passthrough_columns = ["foundid", *STACK_KEY, "side", "zeropoint"]
    rebalanced = joined.select(
        *passthrough_columns, "sun_pa_deg", cutout_struct().alias("cutout")
    ).hint("rebalance", "nightid")
    return rebalanced.select(
        *passthrough_columns,
        align_to_sun_udf("cutout", "sun_pa_deg", "side").alias("pixels"),
    )


def centroid_offsets(
    cutouts: DataFrame, sigma_px: float = 1.5, n_iterations: int = 20
) -> DataFrame:
    """Compute the windowed centroid near each target and its distance from the predicted position."""
    return (
        filter_complete_images(cutouts)
        .withColumn(
            "centre",
            make_windowed_centroid_udf(sigma_px, n_iterations)(cutout_struct()),
        )
        .selectExpr("*", "centre.x AS centre_x", "centre.y AS centre_y")
        .selectExpr("*", "hypot(centre_x - target_x, centre_y - target_y) AS offset_px")
        .drop("centre", "pixels")
    )
