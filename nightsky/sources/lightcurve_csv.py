"""Read and write light curves as RFC 4180 CSV files that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = (
    "foundid bigint, objid bigint, desg string, seq bigint, obsjd double, band string, tmtp double, rh double, "
    "delta double, flux double, mag double, mag_err double, ostat double"
)

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_lightcurves(measurements: DataFrame, path: str) -> None:
    """Write measurements to a new directory, sorted by object and then by time order (`seq`).

    The sort uses range partitioning, so a long light curve can span consecutive files.
    """
    measurements.orderBy("objid", "seq").write.options(**_CSV_OPTIONS).csv(path)


def read_lightcurves(spark: SparkSession, path: str) -> DataFrame:
    # Null is written as an empty field and an empty string as "". The reader distinguishes them only if
    # `nullValue` is a sentinel that never occurs in the data.
    reader = spark.read.schema(SCHEMA).options(**_CSV_OPTIONS)
    return reader.csv(
        path, multiLine=True, nullValue="\0null\0", mode="FAILFAST", enforceSchema=False
    )
