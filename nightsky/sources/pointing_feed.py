"""Parser for the pointing feed, in which each message is a CSV line that announces or corrects an exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightsky.functions.columns import with_columns_no_pushdown
from nightsky.sources.schemas import POINTING_VALUE_COLUMNS

# A cast alone would also accept NaN, Infinity, hexadecimal, suffixes such as 1d, and tabs.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

_REJECT_REASON_SQL = """
    CASE WHEN expid IS NULL THEN 'no_id'
         WHEN csv_line IS NULL OR size(fields) != 7 THEN 'malformed'
         WHEN obsjd IS NULL OR ra_deg IS NULL OR dec_deg IS NULL OR half_deg IS NULL OR band = ''
              OR (zeropoint IS NULL AND zeropoint_text != '') OR side_px IS NULL THEN 'bad_value'
         WHEN NOT (obsjd > 2400000 AND obsjd < 2500000 AND ra_deg >= 0 AND ra_deg < 360
                   AND dec_deg BETWEEN -90 AND 90 AND half_deg > 0 AND half_deg <= 10 AND side_px > 0)
              THEN 'out_of_range'
    END
"""


def _parse_finite_double(column: str) -> str:
    cast_expr = f"try_cast({column} AS double)"
    return f"if({column} RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_expr}) < double('Infinity'), {cast_expr}, NULL)"


def parse_pointings(feed: DataFrame) -> DataFrame:
    """Parse messages into typed columns, with a `reason` for invalid ones. Supports batch and streaming input."""
    field_exprs = {
        name: _parse_finite_double(f"{name}_text") for name in POINTING_VALUE_COLUMNS
    } | {
        "band": "lower(band_text)",
        "side_px": f"if(side_px_text RLIKE r'{_INTEGER_PATTERN}', try_cast(side_px_text AS int), NULL)",
    }
    split_df = with_columns_no_pushdown(
        feed, {"fields": f"split(csv_line, ',', {len(field_exprs) + 1})"}
    )
    raw_fields_df = split_df.selectExpr(
        "*",
        *(
            f"trim(get(fields, {index})) AS {name}_text"
            for index, name in enumerate(field_exprs)
        ),
    )
    return with_columns_no_pushdown(raw_fields_df, field_exprs).selectExpr(
        *feed.columns, *field_exprs, f"{_REJECT_REASON_SQL} AS reason"
    )


def get_rejected_pointings(messages: DataFrame) -> DataFrame:
    """Return the invalid messages, deduplicated."""
    return (
        messages.filter("reason IS NOT NULL")
        .select("msgid", "expid", "csv_line", "reason")
        .distinct()
    )


def get_latest_pointings(messages: DataFrame) -> DataFrame:
    """Return the latest valid message for each exposure, with `is_corrected` set if it had more than one."""
    return (
        messages.filter("reason IS NULL")
        .groupBy("expid")
        .agg(
            expr(
                f"max(struct(received_at, msgid, {', '.join(POINTING_VALUE_COLUMNS)})) AS latest"
            ),
            expr("min(msgid) != max(msgid) AS is_corrected"),
        )
        .select("expid", "latest.*", "is_corrected")
    )
