"""Streaming jobs over detections. Results are independent of arrival order and micro-batch boundaries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from nightsky.functions.criteria import OUTBURST_THRESHOLD, is_well_located
from nightsky.functions.dates import period_index, utc_date
from nightsky.operators.lookups import (
    collect_night_ids,
    filter_by_nights,
    filter_comets,
    with_designation,
)
from nightsky.operators.nightly import magnitude_bin_mask, count_comets_by_bin
from nightsky.operators.ordered import merge_intervals
from nightsky.operators.uncertainty import (
    TRACK_COLUMNS,
    find_abrupt_drops,
    get_surrounding_history,
)
from nightsky.sources.catalog import Catalog
from nightsky.sources.scratch import materialize, materialize_with_aggregate
from nightsky.streaming.changes import read_current, upsert_current
from nightsky.streaming.runner import start_stream


def night_coverage(
    catalog: Catalog, detections: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain distinct comet counts per night in `comet_counts`. The state is one bitmask per night and object."""

    def process_batch(updates_df: DataFrame) -> None:
        catalog.upsert(
            "comet_sightings", filter_comets(updates_df, catalog.read("objects"))
        )
        affected_df = filter_by_nights(
            catalog.read("comet_sightings"), collect_night_ids(updates_df)
        )
        catalog.upsert("comet_counts", count_comets_by_bin(affected_df))

    bin_masks_df = (
        detections.filter(is_well_located())
        .groupBy("nightid", "objid")
        .agg(magnitude_bin_mask())
    )
    return start_stream(
        bin_masks_df, catalog, "comet_counts", process_batch, "update", interval
    )


def target_status(
    catalog: Catalog, detections: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each object's latest position and observation time in `target_status`. Read it with `read_current`."""

    def process_batch(updates_df: DataFrame) -> None:
        enriched_df = with_designation(updates_df, catalog.read("objects"))
        upsert_current(catalog, "target_status", enriched_df.select("*", "latest.*"))

    status_df = detections.groupBy("objid").agg(
        expr("max(struct(obsjd, foundid, nightid, ra_deg, dec_deg, vmag)) AS latest"),
        count("*").alias("n_detections"),
        F.min("obsjd").alias("first_obsjd"),
    )
    return start_stream(
        status_df, catalog, "target_status", process_batch, "update", interval
    )


def outburst_alerts(
    catalog: Catalog,
    detections: DataFrame,
    photometry: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Join detections to their photometry and maintain one alert per night and object in `outburst_alerts`.

    Either side of the join may arrive arbitrarily late, so the first to arrive is buffered in `unmatched`.
    A detection has at most one measurement, so the join state is evicted as soon as the two match.
    """
    alert_key = ["nightid", "objid"]
    value_columns = ("nightid", "objid", "ostat")

    def upsert_alerts(flagged_df: DataFrame) -> None:
        new_df = flagged_df.selectExpr(
            *alert_key,
            "ostat AS max_ostat",
            "foundid AS peak_foundid",
            "1L AS n_flagged",
        )
        night_ids = collect_night_ids(flagged_df)
        existing_df = filter_by_nights(catalog.read("outburst_alerts"), night_ids).join(
            flagged_df, alert_key, "left_semi"
        )
        merged_df = (
            new_df.unionByName(existing_df.drop("desg"))
            .groupBy(*alert_key)
            .agg(
                F.max("max_ostat").alias("max_ostat"),
                expr(
                    "min_by(peak_foundid, struct(-max_ostat, peak_foundid)) AS peak_foundid"
                ),
                F.sum("n_flagged").alias("n_flagged"),
            )
        )
        catalog.upsert(
            "outburst_alerts",
            with_designation(merged_df, catalog.read("objects")),
            within=night_ids,
        )

    def process_batch(batch_df: DataFrame) -> None:
        buffered_df = materialize(
            catalog.read("unmatched").join(batch_df, "foundid", "left_semi")
        )
        joined = batch_df.unionByName(buffered_df).groupBy("foundid")
        joined = materialize(
            joined.agg(
                *(F.max(name).alias(name) for name in value_columns),
                count("*").alias("n_halves"),
            )
        )
        catalog.together(
            partial(
                catalog.upsert,
                "unmatched",
                joined.filter("n_halves = 1"),
                buffered_df.select("foundid"),
            ),
            partial(
                upsert_alerts,
                joined.filter("n_halves > 1").filter(
                    col("ostat") >= OUTBURST_THRESHOLD
                ),
            ),
        )

    events_df = detections.select("foundid", *alert_key).unionByName(
        photometry.select("foundid", "ostat"), True
    )
    return start_stream(
        events_df, catalog, "outburst_alerts", process_batch, interval=interval
    )


def observing_runs(
    catalog: Catalog,
    detections: DataFrame,
    max_gap_days: float = 3.0,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each object's detections into runs of continuous coverage. Read them with `read_runs`.

    Each batch is aggregated to one interval per object and day, which extends or follows the object's latest
    run in `open_runs`. The object's `closed_runs` are read only if a late interval starts before that run.
    """
    if max_gap_days < 1:
        raise ValueError(
            "runs are built from whole days, so max_gap_days must be at least 1"
        )
    run_aggs = [
        F.sum("n_detections").alias("n_detections"),
        F.min("min_vmag").alias("min_vmag"),
    ]
    is_open = col("first_obsjd") == F.max("first_obsjd").over(
        Window.partitionBy("objid")
    )
    derived_columns = {
        "start_date": utc_date("first_obsjd"),
        "period": period_index(col("last_obsjd")),
        "is_open": is_open,
    }

    def process_batch(batch_df: DataFrame) -> None:
        daily_df = materialize(
            batch_df.groupBy("objid", utc_date("obsjd").alias("start_date")).agg(
                F.min("obsjd").alias("first_obsjd"),
                F.max("obsjd").alias("last_obsjd"),
                count("*").alias("n_detections"),
                F.min("vmag").alias("min_vmag"),
            )
        )
        open_df = materialize(read_current(catalog, "open_runs", daily_df))
        late_df = daily_df.join(
            open_df.selectExpr("objid", "first_obsjd AS opened"), "objid"
        ).filter("first_obsjd < opened")
        lookback_start = (F.min("first_obsjd") - max_gap_days - 1).alias("reach")
        late_df, min_lookback_jd = materialize_with_aggregate(
            late_df.groupBy("objid").agg(lookback_start), "min(reach)"
        )
        closed_df = catalog.read("closed_runs").filter(
            col("last_obsjd") >= lit(min_lookback_jd)
        )
        closed_df = closed_df.filter(
            col("period") >= period_index(lit(min_lookback_jd))
        ).join(late_df, "objid")
        reopened_df = closed_df.filter("last_obsjd >= reach").select(*daily_df.columns)
        intervals_df = daily_df.unionByName(open_df).unionByName(reopened_df)
        runs_df = merge_intervals(
            intervals_df,
            ["objid"],
            "first_obsjd",
            "last_obsjd",
            max_gap_days,
            *run_aggs,
        )
        runs_df = materialize(runs_df.withColumns(derived_columns))
        catalog.together(
            partial(
                catalog.upsert,
                "closed_runs",
                runs_df.filter("NOT is_open"),
                reopened_df.select("objid", "start_date"),
            ),
            partial(upsert_current, catalog, "open_runs", runs_df.filter("is_open")),
        )

    observations_df = detections.select("objid", "obsjd", "vmag")
    return start_stream(
        observations_df, catalog, "observing_runs", process_batch, interval=interval
    )


def read_runs(catalog: Catalog) -> DataFrame:
    return catalog.read_plain("closed_runs").unionByName(
        read_current(catalog, "open_runs")
    )


def ephemeris_updates(
    catalog: Catalog, detections: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `update_flags`, the detections with an abrupt drop in uncertainty.

    In-order rows need only their object's latest row, from `track_ends`. A late row can add, change
    or retract its successor's flag, so the batch also re-evaluates the surrounding window of that
    object's history in `uncertainty_track`.
    """
    sort_key = struct("obsjd", "foundid")

    def process_batch(batch_df: DataFrame) -> None:
        previous_df = materialize(
            read_current(catalog, "track_ends", batch_df.select("objid").distinct())
        )
        combined_df = batch_df.unionByName(previous_df)
        late_df = batch_df.join(
            previous_df.select("objid", sort_key.alias("end")), "objid"
        ).filter(sort_key < col("end"))
        late_df = materialize(late_df.select("objid").distinct())
        latest_df = (
            combined_df.groupBy("objid")
            .agg(max_by(struct(*TRACK_COLUMNS), sort_key).alias("last"))
            .select("last.*")
        )
        catalog.together(
            lambda: catalog.append(
                "update_flags",
                find_abrupt_drops(combined_df.join(late_df, "objid", "left_anti")),
            ),
            partial(catalog.append, "uncertainty_track", batch_df),
            partial(upsert_current, catalog, "track_ends", latest_df),
        )
        if not late_df.isEmpty():
            history_df = get_surrounding_history(
                catalog.read("uncertainty_track"),
                batch_df.join(late_df, "objid", "left_semi"),
            )
            flags_df = find_abrupt_drops(history_df).join(
                history_df.filter("is_lead_in"), "foundid", "left_anti"
            )
            reevaluated_df = history_df.filter("NOT is_lead_in")
            catalog.upsert(
                "update_flags",
                flags_df,
                reevaluated_df.select("foundid"),
                collect_night_ids(reevaluated_df),
            )

    return start_stream(
        detections.select(*TRACK_COLUMNS),
        catalog,
        "update_flags",
        process_batch,
        interval=interval,
    )
