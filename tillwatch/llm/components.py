"""Distributed connected components using hooking and pointer jumping."""

from pyspark.sql import DataFrame

from tillwatch.functions.sql import to_aliased_columns
from tillwatch.llm.frames import salted_join, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, the smallest reachable node.

    ``edges`` must be materialized, with ``parent`` less than ``node`` in every row. Each iteration
    redirects the edge to a node's smallest parent to that parent's own smallest parent (pointer
    jumping) and moves the other edges up to merge the two trees (hooking). Path lengths halve on
    each iteration, and the edge count never increases.
    """
    while True:
        endpoints = edges.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (node, parent)"
        )
        node_aggs = to_aliased_columns(
            component="coalesce(min(parent), node)",
            count="count(*)",
            unsettled="min(parent) < max(parent) OR count(parent) BETWEEN 1 AND count(*) - 1",
        )
        nodes = materialize(endpoints.groupBy("node").agg(*node_aggs), "nodes")
        if nodes.filter("unsettled").isEmpty():
            return nodes.select("node", "component")

        for join_key, salt_key in (("node", "parent"), ("parent", "node")):
            labels = nodes.selectExpr(
                f"node AS {join_key}", f"component AS above_{join_key}", "count"
            )
            edges = salted_join(edges, labels, join_key, spread_by=salt_key).drop(
                "count"
            )
        rewired_cols = to_aliased_columns(
            node="IF(parent = above_node, node, greatest(above_node, above_parent))",
            parent="least(above_node, above_parent)",
        )
        edges = materialize(
            edges.select(*rewired_cols).filter("node != parent"), "edges"
        )
