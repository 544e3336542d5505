"""Finding objects that repeatedly appear close together, such as fragments or one body with two designations."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
    row_number,
)

from nightsky.operators.grid import as_side, join_nearby, nearby_objects
from nightsky.operators.hot_groups import find_hot_groups, join_summary
from nightsky.sources.scratch import materialize

# Exposures with more detections than this are treated as crowded.
CROWDING_THRESHOLD = 2000

_AXES = ("x", "y")
_OBSERVATION_KEY = ["expid", "objid"]
_ENCOUNTER_KEY = ["expid", "a_objid", "b_objid"]


def find_companion_links(
    detections: DataFrame,
    max_px: float = 6.0,
    min_exposures: int = 3,
    limit: int = CROWDING_THRESHOLD,
) -> DataFrame:
    """Return the object pairs `a` < `b` that lie within `max_px` of each other on at least `min_exposures` exposures.

    Crowded exposures produce many chance matches, so each object's `min_exposures` - 1 most crowded
    exposures are excluded from candidate generation: a true link must also have an encounter on
    another exposure. The candidate pairs are then looked up by ID on all crowded exposures.
    """
    points = detections.select(*_OBSERVATION_KEY, *_AXES).distinct()
    crowded_exposures = find_hot_groups(detections, ["expid"], limit)
    if crowded_exposures is None:
        encounters = _find_encounters(points, max_px)
    else:
        crowded_points = materialize(crowded_exposures.only(points))
        exposure_sizes = crowded_points.groupBy("expid").agg(count("*").alias("crowd"))
        point_counts = materialize(
            join_summary(
                crowded_points.groupBy(*_OBSERVATION_KEY).count(),
                exposure_sizes,
                ["expid"],
            )
        )
        rank = row_number().over(
            Window.partitionBy("objid").orderBy(desc("crowd"), "expid")
        )
        excluded = point_counts.withColumn("rank", rank).filter(
            col("rank") < min_exposures
        )
        encounters = materialize(
            _find_encounters(
                points.join(excluded, _OBSERVATION_KEY, "left_anti"), max_px
            )
        )
        encounters = encounters.union(
            _find_encounters_for_pairs(
                encounters.drop("expid").distinct(),
                crowded_points,
                point_counts,
                max_px,
            )
        )
    return (
        encounters.groupBy(
            least("a_objid", "b_objid").alias("a"),
            greatest("a_objid", "b_objid").alias("b"),
        )
        .agg(count_distinct("expid").alias("n_exposures"))
        .filter(col("n_exposures") >= min_exposures)
        .select("a", "b")
    )


def _is_within_distance(max_px: float) -> Column:
    return expr("round(hypot(a_x - b_x, a_y - b_y), 6)") <= max_px


def _find_encounters(points: DataFrame, max_px: float) -> DataFrame:
    return nearby_objects(
        points, "expid", _AXES, max_px + 1e-6, _is_within_distance(max_px)
    ).select(*_ENCOUNTER_KEY)


def _find_encounters_for_pairs(
    pairs: DataFrame, points: DataFrame, point_counts: DataFrame, max_px: float
) -> DataFrame:
    """Find the encounters of the given pairs. On each exposure, the object with fewer points is the probe side."""
    a_counts, b_counts = (
        as_side(point_counts, side, "expid", ["count"]) for side in "ab"
    )
    probes = (
        pairs.selectExpr(
            "stack(2, a_objid, b_objid, b_objid, a_objid) AS (a_objid, b_objid)"
        )
        .join(b_counts, "b_objid")
        .join(a_counts, ["expid", "a_objid"])
        .filter("b_count < a_count OR (b_count = a_count AND b_objid < a_objid)")
        .join(as_side(points, "b", "expid", _AXES), ["expid", "b_objid"])
    )
    a_points = as_side(points, "a", "expid", _AXES)
    matches = join_nearby(
        a_points,
        probes,
        ["expid", "a_objid"],
        _AXES,
        max_px + 1e-6,
        _is_within_distance(max_px),
        "left_semi",
    )
    return matches.select(*_ENCOUNTER_KEY)


def companion_groups(detections: DataFrame) -> DataFrame:
    """Return each linked object with its group ID (the lowest member ID), group size and own link count."""
    links = materialize(find_companion_links(detections))
    members = connected_components(links)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return (
        join_summary(members, groups, ["component"])
        .join(_symmetrize_edges(links).groupBy("node").count(), "node")
        .selectExpr("node AS objid", "group_id", "group_size", "count AS n_links")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of the edges (`a`, `b`) with its `component`.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): each node merges into the
    neighbour with the lowest hash until no edges remain. This takes a logarithmic number of
    passes even for a long chain, and no pass collects a node's neighbours in a single task.
    """
    mappings = []
    for seed in itertools.count():
        closed_neighbourhoods = _symmetrize_edges(edges).selectExpr(
            "node", "explode(array(node, neighbour)) AS neighbour"
        )
        mapping = materialize(
            closed_neighbourhoods.groupBy("node").agg(
                expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS to")
            )
        )
        mappings.append(mapping)
        for endpoint in "ab":
            edges = (
                edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
                .withColumn(endpoint, col("to"))
                .drop("to")
            )
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = mappings.pop().withColumnRenamed("to", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(labels.withColumnRenamed("node", "to"), "to", "left")
        labels = materialize(
            resolved.selectExpr("node", "coalesce(component, to) AS component")
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
