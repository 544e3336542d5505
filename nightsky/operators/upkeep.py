"""Catalog maintenance queries: pending work, stale products and data integrity checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from nightsky.functions.criteria import filter_complete_images
from nightsky.operators.hot_groups import join_summary
from nightsky.operators.stacks import filter_stackable
from nightsky.sources.schemas import STACK_KEY

# Maps each stage to its required input and the output that marks it complete for a detection.
STAGES = {
    "cutout": ("detection", "cutout"),
    "projection": ("cutout", "projection"),
    "stack": ("projection", "stack"),
    "preview": ("stack", "preview"),
    "measure": ("cutout", "measurement"),
    "score": ("magnitude", "score"),
}
FILE_KINDS = ("projection", "stack", "preview")


def filter_written_files(product_files: DataFrame) -> DataFrame:
    """Filter out listed files that are empty or not yet written."""
    return product_files.filter("size_bytes > 0").select("kind", "file_path", "foundid")


def find_pending_work(
    detections: DataFrame,
    cutouts: DataFrame,
    files: DataFrame,
    photometry: DataFrame,
    force: bool = False,
) -> DataFrame:
    """Return one row per stage and detection whose input is ready and, unless `force`, whose output is missing.

    The status flags are unioned and aggregated once per detection to avoid a join per stage.
    """
    flag_dfs = [
        detections.selectExpr("foundid", "objid", "nightid", "true AS has_detection"),
        filter_complete_images(cutouts).selectExpr("foundid", "true AS has_cutout"),
        files.selectExpr(
            "foundid", *(f"kind = '{kind}' AS has_{kind}" for kind in FILE_KINDS)
        ),
        photometry.selectExpr(
            "foundid",
            "true AS has_measurement",
            "mag IS NOT NULL AS has_magnitude",
            "ostat IS NOT NULL AS has_score",
        ),
    ]
    flags = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), flag_dfs)
    pending_stages_sql = ", ".join(
        f"if(has_{prerequisite} AND ({force} OR has_{output} IS NOT TRUE), '{stage}', NULL)"
        for stage, (prerequisite, output) in STAGES.items()
    )
    return (
        flags.groupBy("foundid")
        .agg(*(expr(f"max({name}) AS {name}") for name in flags.columns[1:]))
        .filter("has_detection")
        .selectExpr(
            f"explode(array({pending_stages_sql})) AS stage",
            "foundid",
            "objid",
            "nightid",
        )
        .filter("stage IS NOT NULL")
    )


def get_stack_members(detections: DataFrame, cutouts: DataFrame) -> DataFrame:
    """Return the stackable detections that have a complete cutout."""
    members = filter_stackable(detections).select(
        "foundid", *STACK_KEY, "zeropoint", "sun_pa_deg"
    )
    return members.join(filter_complete_images(cutouts).select("foundid"), "foundid")


def match_stack_files(members: DataFrame, files: DataFrame) -> DataFrame:
    """Return the files that contain exactly the members of a stack, with that stack's key.

    Two sets are equal if their intersection is the same size as both, so comparing counts avoids collecting members.
    """
    file_key = ["kind", "file_path"]
    files = files.distinct()
    return (
        members.join(files, "foundid")
        .groupBy(*STACK_KEY, *file_key)
        .count()
        .join(files.groupBy(*file_key).count(), [*file_key, "count"], "left_semi")
        .join(members.groupBy(*STACK_KEY).count(), [*STACK_KEY, "count"], "left_semi")
        .drop("count")
    )


def find_stale_stacks(members: DataFrame, files: DataFrame) -> DataFrame:
    """Return the stacks without an up-to-date file: `missing` if no file contains any member, otherwise `stale`."""
    files = files.filter("kind = 'stack'")
    stacked_ids = files.selectExpr("foundid", "true AS is_stacked").distinct()
    return (
        members.join(stacked_ids, "foundid", "left")
        .groupBy(*STACK_KEY)
        .agg(
            count("*").alias("n_members"),
            expr("count_if(is_stacked IS NULL) AS n_unstacked"),
        )
        .join(match_stack_files(members, files), list(STACK_KEY), "left_anti")
        .selectExpr(
            *STACK_KEY,
            "if(n_unstacked = n_members, 'missing', 'stale') AS state",
            "n_members",
            "n_unstacked",
        )
    )


def find_orphan_products(
    detections: DataFrame,
    cutouts: DataFrame,
    photometry: DataFrame,
    product_files: DataFrame,
) -> DataFrame:
    """Return the products that reference a missing detection, and whether to `delete` or `rebuild` each."""
    members = reduce(
        DataFrame.unionByName,
        [
            cutouts.selectExpr(
                "'cutout' AS kind",
                "string(foundid) AS product",
                "foundid",
                "false AS is_file",
            ),
            photometry.selectExpr(
                "'photometry' AS kind",
                "string(foundid) AS product",
                "foundid",
                "false AS is_file",
            ),
            product_files.selectExpr(
                "kind", "file_path AS product", "foundid", "true AS is_file"
            ).distinct(),
        ],
    )
    return (
        members.join(
            detections.selectExpr("foundid", "true AS is_present"), "foundid", "left"
        )
        .filter("is_file OR is_present IS NULL")
        .groupBy("kind", "product")
        .agg(
            count("*").alias("n_members"),
            expr("count_if(is_present IS NULL) AS n_missing"),
        )
        .filter("n_missing > 0")
        .selectExpr("*", "if(n_missing = n_members, 'delete', 'rebuild') AS action")
    )


def find_integrity_problems(
    objects: DataFrame,
    nights: DataFrame,
    exposures: DataFrame,
    detections: DataFrame,
    photometry: DataFrame,
) -> DataFrame:
    """Return one row per `problem` and `row_id` for records that would break or distort the report."""

    def find_orphans(
        df: DataFrame, parent_df: DataFrame, foreign_key: str
    ) -> DataFrame:
        return df.join(parent_df, foreign_key, "left_anti").select("foundid")

    def find_duplicates(df: DataFrame, id_column: str, *key_columns: str) -> DataFrame:
        duplicate_groups = (
            df.groupBy(*key_columns)
            .agg(F.min(id_column).alias("first"), count("*").alias("n"))
            .filter("n > 1")
        )
        return (
            join_summary(df, duplicate_groups, key_columns)
            .filter(f"{id_column} > first")
            .select(id_column)
        )

    problems = {
        "unknown_object": find_orphans(detections, objects, "objid"),
        "unknown_night": find_orphans(detections, nights, "nightid"),
        "unknown_exposure": find_orphans(detections, exposures, "expid"),
        "repeated_detection": find_duplicates(detections, "foundid", "objid", "expid"),
        "implausible_vmag": detections.filter("vmag <= -30 OR vmag >= 40").select(
            "foundid"
        ),
        "unknown_detection": find_orphans(photometry, detections, "foundid"),
        "missing_designation": objects.filter("desg IS NULL OR desg = ''").select(
            "objid"
        ),
        "repeated_designation": find_duplicates(
            objects.filter("desg != ''"), "objid", "desg"
        ),
    }
    findings = (
        ids.toDF("row_id").selectExpr(f"'{problem}' AS problem", "row_id")
        for problem, ids in problems.items()
    )
    return reduce(DataFrame.unionByName, findings)


def build_night_inventory(
    objects: DataFrame, nights: DataFrame, detections: DataFrame, photometry: DataFrame
) -> DataFrame:
    """Count the catalog's detections, objects, measurements and scores per night."""
    counts = (
        detections.join(
            photometry.selectExpr("foundid", "true AS is_measured", "ostat"),
            "foundid",
            "left",
        )
        .groupBy("nightid", "objid")
        .agg(
            count("*").alias("n"),
            count("is_measured").alias("measured"),
            count("ostat").alias("scored"),
        )
        .join(objects.selectExpr("objid", "true AS is_known"), "objid", "left")
        .groupBy("nightid")
        .agg(
            F.sum("n").alias("n_detections"),
            count("*").alias("n_objects"),
            expr("count_if(is_known IS NULL) AS n_unknown"),
            F.sum("measured").alias("n_measured"),
            F.sum("scored").alias("n_scored"),
        )
    )
    return (
        nights.select("nightid", "night_date")
        .join(counts, "nightid", "full")
        .fillna(0, counts.columns[1:])
    )


def count_rows_per_object(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each object found in any of the tables, with one count column per table."""
    tagged = reduce(
        DataFrame.union,
        (df.selectExpr("objid", f"'{name}' AS source") for name, df in tables.items()),
    )
    return tagged.groupBy("objid").agg(
        *(expr(f"count_if(source = '{name}') AS {name}") for name in tables)
    )


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute the row count and null count of each column of a table in a single scan."""
    column_stats_sql = ", ".join(
        f"struct('{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null)"
        for column in df.columns
    )
    return df.selectExpr(
        f"'{table_name}' AS table_name", f"inline(array({column_stats_sql}))"
    )
