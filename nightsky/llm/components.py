"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Near-duplicate graphs are already almost star-shaped, so this converges in two or three iterations. The
neighbours of a high-degree node are only aggregated or joined, never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from nightsky.operators.hot_groups import join_summary
from nightsky.sources.scratch import materialize


def find_component_roots(links: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to its `root`, the smallest node in its component."""
    edges = materialize(
        links.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").filter(
            "node != root"
        )
    )
    while not _is_star_forest(edges):
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, root)"
        )
        edges = (
            _with_min_neighbour(symmetric_edges)
            .filter("root > node")
            .selectExpr("root AS node", "lowest AS root")
        )
        edges = _with_min_neighbour(materialize(edges)).selectExpr(
            "explode(array(node, root)) AS node", "lowest AS root"
        )
        edges = materialize(edges.filter("node != root").distinct())
    return edges


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return join_summary(
        edges,
        edges.groupBy("node").agg(least("node", F.min("root")).alias("lowest")),
        ["node"],
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_root) AND count(*) > 1 AS loose"))
        .filter("loose")
        .isEmpty()
    )
