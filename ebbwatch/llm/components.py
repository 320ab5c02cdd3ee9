"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.groups import with_group_totals
from ebbwatch.sources.workspace import spill


def with_components(df: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """Add `component_id` by joining the output of `connected_components` on the `key` column."""
    labels = components.select(
        F.col("source").alias(key), F.col("target").alias("component_id")
    )
    return df.join(labels, key, "left").withColumn(
        "component_id", F.coalesce("component_id", key)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce undirected edges (`source`, `target`) to one star graph per connected component.

    The result has one edge from each node to the smallest node in its component, with no
    self-loops. Uses Liu and Tarjan's connect, shortcut and alter algorithm, which never increases
    the edge count and converges in rounds polylogarithmic in the size of the largest component.
    """
    edges = spill(_orient_edges(edges.select("source", "target")), "links")
    while True:
        edges = spill(_orient_edges(_relink_to_parents(edges)), "links")
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = {
        "source": F.greatest("source", "target"),
        "target": F.least("source", "target"),
    }
    return edges.filter("source != target").withColumns(endpoints)


def _relink_to_parents(edges: DataFrame) -> DataFrame:
    """Run one iteration, where a node's parent is the minimum of itself and its neighbours.

    An edge from a node to its parent is redirected to the grandparent. Every other edge is
    replaced by an edge between the parents of its endpoints.
    """
    endpoints = edges.select(
        "source", "target", F.explode(F.array("source", "target")).alias("node")
    )
    parents = (
        with_group_totals(
            endpoints, ["node"], ["source", "target"], parent=F.min("target")
        )
        .groupBy("source", "target")
        .agg(
            F.expr("min(parent) FILTER (WHERE node = source) AS source_parent"),
            F.expr("min(parent) FILTER (WHERE node = target) AS target_parent"),
        )
    )
    return parents.selectExpr(
        "if(source_parent = target, source, source_parent) AS source",
        "target_parent AS target",
        "source_parent != target OR target_parent != target AS moved",
    )
