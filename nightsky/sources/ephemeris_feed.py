"""Parser for the ephemeris feed, in which each JSON reply lists one target's predicted positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, trim

from nightsky.functions.columns import with_columns_no_pushdown
from nightsky.functions.dates import Date, in_span, optional_date_span
from nightsky.sources.schemas import SAMPLE_VALUE_COLUMNS

# Sentinel `position` for a row that represents an entire reply rather than one sample.
WHOLE_REPLY_INDEX = -1

_NUMERIC_FIELDS = ("jd", *SAMPLE_VALUE_COLUMNS)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
# Read samples as strings first, so that one malformed sample does not invalidate the whole reply.
_REPLY_SCHEMA = "samples array<string>"
_SAMPLE_SCHEMA = ", ".join(f"{name} double" for name in _NUMERIC_FIELDS)

_REPLY_REJECT_REASON_SQL = """
    CASE WHEN desg IS NULL OR desg = '' THEN 'no_target'
         WHEN NOT is_json THEN 'broken_json'
         WHEN reply.samples IS NULL THEN 'no_samples'
    END
"""
_SAMPLE_REJECT_REASON_SQL = """
    CASE WHEN jd IS NULL THEN 'no_time'
         WHEN (ra_deg >= 0 AND ra_deg < 360 AND dec_deg BETWEEN -90 AND 90) IS NOT TRUE THEN 'bad_position'
    END
"""


def select_replies(feed: DataFrame, targets: Sequence[str] | None = None) -> DataFrame:
    """Trim spaces from `desg` and return the deduplicated replies for the given targets (default: all)."""
    replies = feed.withColumn("desg", trim("desg"))
    if targets is not None:
        replies = replies.filter(col("desg").isin(list(targets)))
    # Parsing costs far more than this shuffle, which also distributes the replies across all cores.
    return replies.distinct()


def parse_replies(
    replies: DataFrame, start: Date | None = None, stop: Date | None = None
) -> DataFrame:
    """Parse replies into one row per sample or invalid reply. Invalid rows have a `reason` and their raw `content`.

    Values that are not finite JSON numbers become null.
    If a date range is given, valid samples outside it are filtered out.
    """
    reply_cols = ["replyid", "received_at", "desg"]
    # The JSON parser stops after the first value; wrapping the payload in an array detects trailing content.
    is_json = "json_array_length(concat('[', payload, ',0]')) <=> 2"
    exploded_df = (
        with_columns_no_pushdown(
            replies,
            {
                "reply": from_json("payload", _REPLY_SCHEMA, _STRICT_JSON_OPTIONS),
                "is_json": is_json,
            },
        )
        .selectExpr("*", f"{_REPLY_REJECT_REASON_SQL} AS reason")
        .selectExpr(
            "*",
            "posexplode(if(reason IS NULL, reply.samples, array(payload))) AS (index, content)",
        )
        .selectExpr(
            *reply_cols,
            f"if(reason IS NULL, index, {WHOLE_REPLY_INDEX}) AS position",
            "content",
            "reason",
        )
    )
    numeric_exprs = [
        f"if(abs(sample.{name}) < double('Infinity'), sample.{name}, NULL) AS {name}"
        for name in _NUMERIC_FIELDS
    ]
    return (
        with_columns_no_pushdown(
            exploded_df,
            {"sample": from_json("content", _SAMPLE_SCHEMA, _STRICT_JSON_OPTIONS)},
        )
        .selectExpr(*exploded_df.columns, *numeric_exprs)
        .withColumn("reason", expr(f"coalesce(reason, {_SAMPLE_REJECT_REASON_SQL})"))
        .filter(
            col("reason").isNotNull() | in_span("jd", optional_date_span(start, stop))
        )
        .withColumn("content", expr("if(reason IS NULL, NULL, content)"))
    )


def get_rejected_samples(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid replies and samples, deduplicated."""
    return (
        parsed_df.filter("reason IS NOT NULL")
        .select("replyid", "position", "desg", "content", "reason")
        .distinct()
    )


def get_latest_samples(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid sample for each target and time."""
    latest = expr(
        f"max_by(struct({', '.join(SAMPLE_VALUE_COLUMNS)}), struct(received_at, replyid, position)) AS latest"
    )
    return (
        parsed_df.filter("reason IS NULL")
        .groupBy("desg", "jd")
        .agg(latest)
        .select("desg", "jd", "latest.*")
    )
