"""String formatting expressions for chat messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_number,
    lit,
    replace,
    translate,
    url_encode,
    when,
)

# Replacements that convert HTML form encoding to RFC 3986 percent-encoding, with slashes left unescaped.
_FORM_TO_URL = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def percent_encode(text: Column) -> Column:
    """Escape every UTF-8 byte except ASCII letters, digits and _ . - ~ /."""
    encoded = url_encode(text)
    for form_token, url_token in _FORM_TO_URL.items():
        encoded = replace(encoded, lit(form_token), lit(url_token))
    return encoded


def format_one_decimal(number: Column | str) -> Column:
    """Format to one decimal place, rounding the exact binary value half to even: 18.25 -> 18.2, 3.15 -> 3.1.

    Digits after the seventeenth are written as zeros.
    """
    return translate(format_number(number, 1), ",", "")


def chat_link(base_url: str, query_param: str, label: Column) -> Column:
    """Build a `<url|label>` chat link to `base_url` with the query string `query_param=label`."""
    return concat(
        lit(f"<{base_url}?{query_param}="),
        percent_encode(label),
        lit("|"),
        label,
        lit(">"),
    )


def format_count(count_col: str, singular: str, plural: str) -> Column:
    noun = when(col(count_col) == 1, singular).otherwise(plural)
    return concat_ws(" ", col(count_col).cast("string"), noun)
