"""Build the nightly chat message, using the same query plan for a single night or a whole archive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from nightsky.functions.text import chat_link, format_count, format_one_decimal
from nightsky.operators import nightly
from nightsky.operators.lookups import filter_by_nights, with_designation
from nightsky.operators.uncertainty import find_ephemeris_updates
from nightsky.sources.scratch import materialize


class SectionFormat(NamedTuple):
    heading: str
    separator: str
    if_empty: str


# Formatting for the four list sections of the message.
SECTIONS = {
    "brightest": SectionFormat("", "\n", "(not applicable)"),
    "best_observed": SectionFormat("", "\n", "(not applicable)"),
    "outbursts": SectionFormat(
        "Possible outbursts:\n  ", "\n  ", "No suspected outbursts."
    ),
    "updates": SectionFormat("\nPossible ephemeris updates:\n  ", "\n  ", ""),
}


@dataclass(frozen=True)
class Report:
    """Builds the message components for the nights in `nightids`, or for all nights if it is None."""

    objects: DataFrame
    nights: DataFrame
    detections: DataFrame
    photometry: DataFrame
    base_url: str
    nightids: Sequence[int] | None = None

    def links(self) -> DataFrame:
        """Return each section entry as a chat link with its value and its position in the section."""
        ranked_entries = nightly.with_nightly_rank(
            materialize(self._lines()), col("sort_key"), ["nightid", "section"]
        )
        return ranked_entries.select("nightid", "section", "objid", "position", "line")

    def sections(self) -> DataFrame:
        """Return one row per night with the text of the four sections."""
        return self._with_sections(filter_by_nights(self.nights, self.nightids)).select(
            "nightid", *SECTIONS
        )

    def summaries(self) -> DataFrame:
        """Return one row per night with its counts, sections and summary paragraph `text`."""
        date = col("night_date").cast("string")
        summary_text = format_string(
            "On the night of %s, out of %s, %s found.\n%s%s\n\n",
            chat_link(self.base_url, "date", date),
            format_count("exposures", "exposure", "exposures"),
            format_count("n_total", "comet was", "comets were"),
            "outbursts",
            "updates",
        )
        no_exposures_text = format_string("No exposures were taken on %s.", date)
        counts = nightly.magnitude_coverage(
            self._sightings, filter_by_nights(self.nights, self.nightids)
        )
        return self._with_sections(counts).withColumn(
            "text", when(_has_exposures(), summary_text).otherwise(no_exposures_text)
        )

    def messages(self, title: str) -> DataFrame:
        """Return one row per night with the message components and the JSON `payload`."""
        bins = nightly.MAGNITUDE_BINS
        fallback = concat(
            lit(f"{title} daily summary for "), col("night_date").cast("string")
        )
        coverage_text = concat_ws(
            "\n", *(col(mag_bin.column).cast("string") for mag_bin in bins)
        )
        message_cols = {
            "fallback": when(_has_exposures(), fallback).otherwise(col("text")),
            "title": lit(f"<{self.base_url}|{title}> Daily Summary"),
            "text": col("text"),
            "covered": when(_has_exposures(), coverage_text),
            "brightest": when(_has_exposures(), col("brightest")),
            "best_observed": when(_has_exposures(), col("best_observed")),
        }
        fields = array(
            _build_message_field(
                "V (mag)", lit("\n".join(mag_bin.label for mag_bin in bins)), short=True
            ),
            _build_message_field("Comets covered", col("covered"), short=True),
            _build_message_field("Brightest comets:", col("brightest"), short=False),
            _build_message_field(
                "Best-observed comets:", col("best_observed"), short=False
            ),
        )
        attachment = struct(
            "fallback", "title", "text", when(_has_exposures(), fields).alias("fields")
        )
        payload = to_json(
            struct(array(attachment).alias("attachments")), {"ignoreNullFields": "true"}
        )
        return (
            self.summaries()
            .withColumns(message_cols)
            .select("nightid", "night_date", *message_cols, payload.alias("payload"))
        )

    @cached_property
    def _sightings(self) -> DataFrame:
        """Aggregated comet detections, materialized so the counts and both comet sections share one scan."""
        return materialize(
            nightly.aggregate_comet_detections(
                filter_by_nights(self.detections, self.nightids), self.objects
            )
        )

    def _lines(self) -> DataFrame:
        outbursts = nightly.outburst_candidates(
            filter_by_nights(self.detections, self.nightids), self.photometry
        )
        best_observed = nightly.best_observed_comets(self._sightings)
        ephemeris_updates = find_ephemeris_updates(self.detections, self.nightids)
        section_dfs = [
            _build_section_entries(
                "brightest",
                nightly.brightest_comets(self._sightings),
                "position",
                format_one_decimal("mean_vmag"),
            ),
            _build_section_entries(
                "best_observed", best_observed, "-n_detections", col("n_detections")
            ),
            _build_section_entries(
                "outbursts", outbursts, "0", format_one_decimal("max_ostat")
            ),
            _build_section_entries(
                "updates",
                ephemeris_updates,
                "-max_rate",
                format_one_decimal("max_rate"),
            ),
        ]
        link = chat_link(self.base_url, "target", expr("coalesce(desg, string(objid))"))
        entries = with_designation(
            reduce(DataFrame.unionByName, section_dfs), self.objects
        )
        return entries.withColumn("line", format_string("%s (%s)", link, "value")).drop(
            "desg", "value"
        )

    def _with_sections(self, nights: DataFrame) -> DataFrame:
        # The message needs all lines of a section in one value. Each list is bounded at one line per object.
        entry = struct("sort_key", "objid", "line")
        section_aggs = [
            sort_array(collect_list(when(col("section") == name, entry))).alias(name)
            for name in SECTIONS
        ]
        joined_df = nights.join(
            self._lines().groupBy("nightid").agg(*section_aggs), "nightid", "left"
        )
        return joined_df.withColumns(
            {
                name: _format_section(col(name)["line"], SECTIONS[name])
                for name in SECTIONS
            }
        )


def _has_exposures() -> Column:
    return col("exposures") != 0


def _build_section_entries(
    section: str, df: DataFrame, sort_key: str, value: Column
) -> DataFrame:
    return df.select(
        "nightid",
        "objid",
        lit(section).alias("section"),
        expr(f"double({sort_key}) AS sort_key"),
        value.cast("string").alias("value"),
    )


def _format_section(lines: Column, section_format: SectionFormat) -> Column:
    text = concat(
        lit(section_format.heading), array_join(lines, section_format.separator)
    )
    return when(array_size(lines) > 0, text).otherwise(section_format.if_empty)


def _build_message_field(title: str, value: Column, short: bool) -> Column:
    return struct(
        lit(title).alias("title"), value.alias("value"), lit(short).alias("short")
    )
