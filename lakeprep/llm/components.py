"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with its component's smallest node.

    Union-find in rounds: every node hangs itself under the smallest node it
    touches, and the edges are then drawn between those. At least half of the
    nodes of each component disappear per round, and the smallest one never
    does. Returns ``node``, ``component``; a node without edges has no row.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    steps = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        up = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "parents")
        steps.append(up)
        edges = stored(
            edges.join(up.selectExpr("node AS a", "component AS x"), "a")
            .join(up.selectExpr("node AS b", "component AS y"), "b")
            .where("x <> y")
            .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
            .distinct(),
            "edges",
        )
    if not steps:
        return edges.selectExpr("a AS node", "b AS component")
    return reduce(_then, steps)


def _then(labels: DataFrame, up: DataFrame) -> DataFrame:
    """Follow ``labels`` one round further up."""
    higher = up.selectExpr("node AS component", "component AS root")
    return labels.join(higher, "component", "left").selectExpr("node", "coalesce(root, component) AS component")
