"""Distributed connected components.

See Liu and Tarjan, "Simple concurrent labeling algorithms for connected components" (2019).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.frames import Materializer, stored
from kerbstone.operators.skew import salted_join


def connected_components(
    edges: DataFrame, materialize: Materializer = stored
) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum id in its connected component.

    `edges` has two id columns. Direction, duplicates, self-loops and edges with a null are ignored.
    In each iteration, a node's parent is its smallest neighbour. The edge to the parent is
    redirected to the grandparent, and the node's other edges move to the parents of both endpoints.
    This halves path lengths, so few iterations are needed. Each is written with `materialize`, so
    losing an executor requires recomputing at most one iteration.
    """
    edges = materialize(_normalize_edges(edges.toDF("node", "root")))
    while not _has_converged(edges):
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        root_parents = parents.selectExpr("node AS root", "parent AS above")
        with_parent = salted_join(edges, parents, ["node"], ["root"])
        updated_edges = salted_join(
            with_parent, root_parents, ["root"], ["node"], "left"
        ).selectExpr(
            "if(root = parent, node, parent) AS node", "coalesce(above, root) AS root"
        )
        edges = materialize(_normalize_edges(updated_edges))
    return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoint_exprs = "greatest(node, root) AS node", "least(node, root) AS root"
    return edges.filter("node != root").selectExpr(*endpoint_exprs).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star, with each non-root node on exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    is_unresolved = F.expr("bool_or(has_root) AND count(*) > 1").alias("tangled")
    return endpoints.groupBy("id").agg(is_unresolved).filter("tangled").isEmpty()
