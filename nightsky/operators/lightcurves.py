"""Light curves: per-object measurement time series, summaries and fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    floor,
    lit,
    try_divide,
)

from nightsky.functions.criteria import (
    OUTBURST_THRESHOLD,
    has_distances,
    has_prediction,
    reduced_magnitude,
    is_well_located,
    is_well_measured,
)
from nightsky.functions.dates import utc_date
from nightsky.operators.clipping import MAX_VALUES_PER_TASK, fit_sigma_clipped_line
from nightsky.operators.hot_groups import find_hot_groups, group_median, join_summary
from nightsky.operators.lookups import filter_comets, with_designation, with_photometry
from nightsky.operators.ordered import (
    two_sided_asof_join,
    assign_blocks,
    with_row_number,
)
from nightsky.sources.scratch import materialize

SERIES_KEY = ["objid", "band"]


def good_measurements(detections: DataFrame, photometry: DataFrame) -> DataFrame:
    """Return the detections whose magnitude is precise enough to fit, joined to their photometry."""
    return with_photometry(detections, photometry.filter(is_well_measured()))


def with_sequence_number(
    df: DataFrame, detections: DataFrame, tie_breaker: str = "foundid"
) -> DataFrame:
    """Add `seq`, a 1-based row number per object in time order, to a `df` derived from `detections`."""
    order_cols = ["obsjd", tie_breaker]
    return with_row_number(
        assign_blocks(df, ["objid"], order_cols, source=detections),
        ["objid"],
        order_cols,
        "seq",
    )


def numbered_measurements(
    detections: DataFrame, photometry: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return every measurement with its designation and `seq`, its position in the object's light curve."""
    value_cols = [
        "obsjd",
        "band",
        "tmtp",
        "rh",
        "delta",
        "flux",
        "mag",
        "mag_err",
        "ostat",
    ]
    measurements = with_sequence_number(
        with_photometry(detections, photometry).select("foundid", "objid", *value_cols),
        detections,
    )
    return with_designation(measurements, objects).select(
        "foundid", "objid", "desg", "seq", *value_cols
    )


def target_summaries(
    objects: DataFrame, detections: DataFrame, photometry: DataFrame
) -> DataFrame:
    """Summarize each object's observation history in one row, including objects with no detections."""
    nightly_stats = (
        with_photometry(detections, photometry, "left")
        .groupBy("objid", "nightid")
        .agg(
            count("*").alias("n_detections"),
            F.min("obsjd").alias("first_obsjd"),
            F.max("obsjd").alias("last_obsjd"),
            count("mag").alias("n_measured"),
            F.min("mag").alias("min_mag"),
            expr("max(if(mag IS NULL, NULL, struct(obsjd, foundid, mag))) AS latest"),
            F.max("ostat").alias("max_ostat"),
        )
    )
    object_stats = nightly_stats.groupBy("objid").agg(
        F.sum("n_detections").alias("n_detections"),
        count("*").alias("n_nights"),
        F.min("first_obsjd").alias("first_obsjd"),
        F.max("last_obsjd").alias("last_obsjd"),
        F.sum("n_measured").alias("n_measured"),
        F.min("min_mag").alias("min_mag"),
        expr("max(latest).mag AS latest_mag"),
        count_if(col("max_ostat") >= OUTBURST_THRESHOLD).alias("n_outburst_nights"),
    )
    count_cols = [name for name in object_stats.columns if name.startswith("n_")]
    return (
        objects.select("objid", "desg")
        .join(object_stats, "objid", "left")
        .fillna(0, count_cols)
    )


def nightly_points(detections: DataFrame, photometry: DataFrame) -> DataFrame:
    """Compute the weighted mean magnitude, its error and the reduced chi-square per object, night and band.

    Summing squares of raw magnitudes would cause catastrophic cancellation, and a second pass would
    repeat the join. Instead, sums are taken relative to each magnitude rounded to the nearest 0.01
    and then recentred on the group mean.
    """
    group_keys = ["objid", "nightid", "band"]
    group_window = Window.partitionBy(*group_keys)
    return (
        with_photometry(
            detections, photometry.filter("mag IS NOT NULL AND mag_err > 0")
        )
        .selectExpr(
            *group_keys,
            "mag",
            "rint(100 * mag) / 100 AS anchor",
            "1 / (mag_err * mag_err) AS w",
        )
        .groupBy(*group_keys, "anchor")
        .agg(
            count("*").alias("n"),
            F.sum("w").alias("w"),
            expr("sum(w * (mag - anchor)) AS wd"),
            expr("sum(w * (mag - anchor) * (mag - anchor)) AS wdd"),
        )
        .withColumn(
            "mean_mag",
            expr("sum(w * anchor + wd)").over(group_window)
            / F.sum("w").over(group_window),
        )
        .selectExpr(
            "*",
            "wdd + (anchor - mean_mag) * (2 * wd + w * (anchor - mean_mag)) AS squares",
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_points"),
            F.max("mean_mag").alias("mean_mag"),
            expr("1 / sqrt(sum(w)) AS mean_err"),
            expr("try_divide(greatest(sum(squares), 0), sum(n) - 1) AS chi2"),
        )
    )


def colors(
    detections: DataFrame,
    photometry: DataFrame,
    blue_band: str = "g",
    red_band: str = "r",
) -> DataFrame:
    """Compute each object's colour by pairing each blue measurement with the nearest red one in the same night."""
    join_keys = ["objid", "nightid"]
    measurements = good_measurements(
        detections.filter(col("band").isin(blue_band, red_band)), photometry
    )
    measurements = materialize(
        measurements.select(*join_keys, "band", "obsjd", "foundid", "mag")
    )
    blue_mags = measurements.filter(col("band") == blue_band).drop("band")
    red_mags = (
        measurements.filter(col("band") == red_band)
        .groupBy(*join_keys, "obsjd")
        .agg(expr("min_by(mag, foundid) AS mag"))
    )
    nearest_mag_sql = "if(before IS NULL OR after.obsjd - obsjd < obsjd - before.obsjd, after.mag, before.mag)"
    pairs = (
        two_sided_asof_join(blue_mags, red_mags, join_keys, "obsjd")
        .selectExpr(*join_keys, f"mag - {nearest_mag_sql} AS color")
        .dropna()
    )
    return group_median(
        materialize(pairs),
        ["objid"],
        "color",
        count("*").alias("n_pairs"),
        # collect_set is safe here because its size is bounded by the number of nights.
        expr("bigint(size(collect_set(nightid))) AS n_nights"),
        F.min("color").alias("min_color"),
        F.max("color").alias("max_color"),
    ).selectExpr(
        "objid",
        "n_pairs",
        "n_nights",
        "median AS median_color",
        "min_color",
        "max_color",
    )


def perihelion_activity(
    objects: DataFrame, detections: DataFrame, photometry: DataFrame, bin_days: int = 30
) -> DataFrame:
    """Aggregate each comet's distance-corrected magnitude per band, binned by time from perihelion."""
    comet_detections = filter_comets(
        detections.filter(has_distances() & col("tmtp").isNotNull()), objects
    )
    points = good_measurements(comet_detections, photometry).select(
        *SERIES_KEY,
        floor(col("tmtp") / bin_days).alias("tmtp_bin"),
        "rh",
        reduced_magnitude().alias("h"),
    )
    group_keys = [*SERIES_KEY, "tmtp_bin"]
    extra_aggs = (
        count("*").alias("n_points"),
        avg("rh").alias("mean_rh"),
        F.min("h").alias("min_h"),
    )
    return group_median(materialize(points), group_keys, "h", *extra_aggs).selectExpr(
        *group_keys, "n_points", "mean_rh", "median AS median_h", "min_h"
    )


def prediction_residuals(
    detections: DataFrame, photometry: DataFrame, nights: DataFrame, days: int = 14
) -> DataFrame:
    """Compare median magnitude residuals in the last `days` days with earlier ones, per object and band."""
    latest_date = lit(nights.agg(F.max("night_date")).first()[0]).cast("date")
    is_recent = coalesce(utc_date("obsjd") > date_sub(latest_date, days), lit(False))
    residuals = good_measurements(
        detections.filter(has_prediction()), photometry
    ).select(*SERIES_KEY, is_recent.alias("is_recent"), expr("mag - vmag AS residual"))
    return (
        group_median(
            materialize(residuals),
            [*SERIES_KEY, "is_recent"],
            "residual",
            count("*").alias("n"),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            expr("sum(if(is_recent, 0, n)) AS n_earlier"),
            expr("sum(if(is_recent, n, 0)) AS n_recent"),
            expr("max(median) FILTER (WHERE NOT is_recent) AS median_earlier"),
            expr("max(median) FILTER (WHERE is_recent) AS median_recent"),
        )
        .withColumn("brightening", expr("median_earlier - median_recent"))
    )


def recovery_completeness(detections: DataFrame, photometry: DataFrame) -> DataFrame:
    """Compute the fraction of attempted measurements that recovered their target, per band and 0.5 mag bin."""
    eligible_detections = detections.filter(has_prediction() & is_well_located())
    attempts = photometry.select(
        "foundid", coalesce(is_well_measured(), lit(False)).alias("recovered")
    )
    return (
        eligible_detections.join(attempts, "foundid", "left")
        .groupBy("band", expr("floor(2 * vmag) / 2 AS vmag_bin"))
        .agg(
            count("*").alias("n_detections"),
            count("recovered").alias("n_attempted"),
            count_if("recovered").alias("n_recovered"),
            expr("count(DISTINCT if(recovered, objid, NULL)) AS n_objects_recovered"),
        )
        .withColumn("completeness", try_divide("n_recovered", "n_attempted"))
    )


def fit_brightness_laws(
    objects: DataFrame,
    detections: DataFrame,
    photometry: DataFrame,
    min_points: int = 5,
    min_rh_ratio: float = 1.05,
) -> DataFrame:
    """Fit mag = abs_mag + 5 log10(delta) + 2.5 activity log10(rh) per comet and band.

    The weighted least-squares fit uses mean-centred sums, so no series is collected into one task.
    """
    points = materialize(
        good_measurements(
            filter_comets(detections.filter(has_distances()), objects), photometry
        ).selectExpr(
            *SERIES_KEY,
            "rh",
            "2.5D * log10(rh) AS x",
            "mag - 5 * log10(delta) AS y",
            "1 / (mag_err * mag_err) AS w",
        )
    )
    weighted_means = (
        points.groupBy(*SERIES_KEY)
        .agg(
            expr("sum(w * x) / sum(w) AS mean_x"),
            expr("sum(w * y) / sum(w) AS mean_y"),
            (
                (count("*") >= min_points) & (F.max("rh") >= min_rh_ratio * F.min("rh"))
            ).alias("is_constrained"),
        )
        .filter("is_constrained")
    )
    moments = [
        expr(f"sum(w * d{a} * d{b}) / sum(w) AS {a}{b}") for a, b in ("xx", "xy", "yy")
    ]
    return (
        join_summary(points, weighted_means, SERIES_KEY)
        .selectExpr("*", "x - mean_x AS dx", "y - mean_y AS dy")
        .groupBy(*SERIES_KEY, "mean_x", "mean_y")
        .agg(count("*").alias("n_points"), *moments)
        .selectExpr(
            *SERIES_KEY,
            "n_points",
            "mean_y - mean_x * xy / xx AS abs_mag",
            "xy / xx AS activity",
            "sqrt(greatest(yy - xy * xy / xx, 0)) AS rms",
        )
    )


def fit_quiescent_trends(
    detections: DataFrame,
    photometry: DataFrame,
    min_points: int = 8,
    min_nights: int = 3,
    limit: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Fit a sigma-clipped linear trend to the distance-corrected magnitudes of each object and band."""
    measurements = good_measurements(detections.filter(has_distances()), photometry)
    measurements = materialize(
        measurements.select(
            *SERIES_KEY, "nightid", "obsjd", reduced_magnitude().alias("h")
        )
    )
    eligible_series = (
        measurements.groupBy(*SERIES_KEY)
        .agg(count("*").alias("n_points"), count_distinct("nightid").alias("n_nights"))
        .filter((col("n_points") >= min_points) & (col("n_nights") >= min_nights))
    )
    points = measurements.selectExpr(*SERIES_KEY, "obsjd AS t", "h AS y")
    return (
        fit_sigma_clipped_line(
            points,
            SERIES_KEY,
            find_hot_groups(measurements, SERIES_KEY, limit),
            sigmas=2.5,
            floor=0.05,
        )
        .join(eligible_series, SERIES_KEY, "left_semi")
        .selectExpr(*SERIES_KEY, "n_points", "n_kept", "mean AS mean_h", "slope", "rms")
    )
