"""Nightly stacks of each target's aligned images, and the previews, differences and coma profiles derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, expr, unix_date

from nightsky.functions.pixels import (
    CENTRE,
    DISTANCES_FROM_CENTRE,
    N_PIXELS,
    DEFAULT_SIDE,
    cutout_struct,
    median_image_udf,
    make_median_stacker,
    make_preview_udf,
    subtract_sky_udf,
)
from nightsky.operators.cutouts import (
    sun_aligned_images,
    join_detections,
    with_default_side,
)
from nightsky.operators.hot_groups import (
    MAX_MEDIAN_VALUES,
    find_hot_groups,
    group_median,
)
from nightsky.sources.schemas import STACK_KEY, TABLES
from nightsky.sources.scratch import materialize_in_pixel_batches

STACK_ZEROPOINT = 25

# Maximum number of default-size images (or the equivalent pixel count) that a task combines at once: about 30 MB.
MAX_IMAGES_PER_TASK = 16_384

_STACK_GROUP_COLUMNS = [*STACK_KEY, "side"]
_FLUX_SCALE_SQL = f"pow(10, 0.4D * ({STACK_ZEROPOINT} - zeropoint))"


def filter_stackable(detections: DataFrame) -> DataFrame:
    """Return the detections whose images can be aligned and scaled to a common zeropoint."""
    return detections.filter("sun_pa_deg IS NOT NULL AND zeropoint IS NOT NULL")


def build_nightly_stacks(
    cutouts: DataFrame,
    detections: DataFrame,
    max_images: int = MAX_IMAGES_PER_TASK,
    max_values: int = MAX_MEDIAN_VALUES,
) -> DataFrame:
    """Median-stack the sky-subtracted images per object, night, band and image `side`, listing them in `members`.

    Stacks of more than `max_images` images use a distributed per-pixel median. All other stacks
    are returned clustered by night.
    """
    detections = filter_stackable(detections)
    image_sizes = detections.join(
        with_default_side(cutouts).select("foundid", "side"), "foundid"
    )
    hot_groups = find_hot_groups(
        image_sizes, STACK_KEY, max_images * N_PIXELS, size="sum(bigint(side) * side)"
    )
    if hot_groups is None:
        return _stack_in_task(cutouts, detections)
    images = sun_aligned_images(cutouts, hot_groups.only(detections))
    images = materialize_in_pixel_batches(
        images.withColumn("pixels", subtract_sky_udf("pixels", expr(_FLUX_SCALE_SQL)))
    )
    return _stack_in_task(cutouts, hot_groups.without(detections)).unionByName(
        _stack_by_pixel(images, max_values)
    )


def _stack_in_task(cutouts: DataFrame, detections: DataFrame) -> DataFrame:
    """Build each partition's stacks sequentially. Cutouts are sorted before alignment because they are smaller then."""
    sort_keys = ["nightid", "objid", "band", "side"]
    return (
        join_detections(with_default_side(cutouts), detections)
        .select(
            *_STACK_GROUP_COLUMNS,
            "foundid",
            "sun_pa_deg",
            expr(f"{_FLUX_SCALE_SQL} AS scale"),
            cutout_struct().alias("cutout"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "foundid")
        .mapInArrow(make_median_stacker(_STACK_GROUP_COLUMNS), TABLES["stacks"].ddl)
    )


def _stack_by_pixel(images: DataFrame, max_values: int) -> DataFrame:
    pixel_values = images.selectExpr(
        *_STACK_GROUP_COLUMNS, "posexplode(pixels) AS (index, value)"
    )
    median_images = (
        group_median(
            pixel_values, [*_STACK_GROUP_COLUMNS, "index"], "value", limit=max_values
        )
        .groupBy(*_STACK_GROUP_COLUMNS)
        .agg(expr("sort_array(collect_list(struct(index, median))).median AS pixels"))
    )
    members = images.groupBy(*_STACK_GROUP_COLUMNS).agg(
        expr("sort_array(collect_list(foundid)) AS members")
    )
    return members.join(median_images, _STACK_GROUP_COLUMNS)


def build_previews(stacks: DataFrame, block_size: int = 3) -> DataFrame:
    """Replace each stack's pixels with `levels`: block means rescaled to 0..255, or all 0 for a constant image."""
    return stacks.withColumn(
        "pixels", make_preview_udf(block_size)("pixels")
    ).withColumnRenamed("pixels", "levels")


def compute_stack_differences(
    stacks: DataFrame,
    nights: DataFrame,
    lookback_days: int = 14,
    radius_px: float = 3.0,
) -> DataFrame:
    """Subtract from each stack the median of the target's same-band stacks from the previous `lookback_days` days.

    `excess` is the sum of the difference within `radius_px` of the centre. A target has one stack
    per band and date, so the window holds at most `lookback_days` images.
    """
    lookback_window = (
        Window.partitionBy("objid", "band")
        .orderBy(unix_date("night_date"))
        .rangeBetween(-lookback_days, -1)
    )
    core_pixels_sql = ", ".join(
        f"pixels[{index}]"
        for index, distance in enumerate(DISTANCES_FROM_CENTRE)
        if distance <= radius_px
    )
    excess_sql = (
        "if(size(core) > 0, aggregate(core, 0D, (sum, value) -> sum + value), NULL)"
    )
    return (
        stacks.join(nights.select("nightid", "night_date"), "nightid")
        .withColumn("history", collect_list("pixels").over(lookback_window))
        .filter("size(history) > 0")
        .withColumn("baseline", median_image_udf("history"))
        .withColumn(
            "pixels", expr("zip_with(pixels, baseline, (now, before) -> now - before)")
        )
        .withColumn("core", expr(f"array_compact(array({core_pixels_sql}))"))
        .selectExpr(
            *STACK_KEY,
            "bigint(size(history)) AS n_history",
            f"{excess_sql} AS excess",
            "pixels",
        )
    )


def compute_coma_profiles(stacks: DataFrame, n_rings: int = CENTRE) -> DataFrame:
    """Compute the mean level, enclosed flux and sunward excess per stack and one-pixel-wide ring."""
    cumulative_window = Window.partitionBy(*STACK_KEY).orderBy("ring")
    return (
        stacks.selectExpr(*STACK_KEY, "posexplode_outer(pixels) AS (index, value)")
        .selectExpr(
            "*",
            f"index % {DEFAULT_SIDE} - {CENTRE} AS dx",
            f"index DIV {DEFAULT_SIDE} - {CENTRE} AS dy",
        )
        .selectExpr("*", "int(sqrt(dx * dx + dy * dy)) AS ring")
        .filter(col("ring") < n_rings)
        .groupBy(*STACK_KEY, "ring")
        .agg(
            expr("int(count(value)) AS n_pixels"),
            avg("value").alias("mean_level"),
            F.sum("value").alias("enclosed"),
            expr(
                "avg(value) FILTER (WHERE dx > 0) - avg(value) FILTER (WHERE dx < 0) AS sunward_excess"
            ),
        )
        .withColumn("enclosed", F.sum("enclosed").over(cumulative_window))
    )
