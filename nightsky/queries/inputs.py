"""Helpers for reading a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightsky.plans.runs import CORE_TABLES
from nightsky.sources.catalog import Catalog
from nightsky.sources.scratch import create_scratch_folder
from nightsky.sources.tables import read_table

# Default query parameters.
BASE_URL = "https://sky.example/browse"
DATE = "2019-11-05"
EPHEMERIS_DATES = ("2017-10-15", "2020-12-31")


def tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read the given tables from `folder` with their declared schemas."""
    return [read_table(spark, folder, name) for name in table_names]


def create_scratch_catalog(
    spark: SparkSession, folder: str, *table_names: str
) -> Catalog:
    """Create a scratch catalog and attach the given tables from `folder`."""
    catalog = Catalog(spark, create_scratch_folder(spark, "catalog").path)
    catalog.attach(folder, *table_names)
    return catalog


def create_full_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Create a scratch catalog and attach all catalog tables from `folder`."""
    return create_scratch_catalog(
        spark, folder, *CORE_TABLES, "product_files", "vettings"
    )
