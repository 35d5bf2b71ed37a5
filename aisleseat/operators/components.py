"""Connected components of a graph of any diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from aisleseat.operators.joins import salted_join
from aisleseat.operators.staging import write_work_table


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest node reachable from it.

    In each iteration, every node takes its smallest neighbour as its parent, and edges are rewired
    to their endpoints' parents (Liu and Tarjan, 2019). Paths shrink geometrically, so long chains
    converge quickly. The loop ends when every component is a star. No part of the graph is
    broadcast, and joins are salted to spread the edges of high-degree nodes across tasks.
    """
    edges = write_work_table(_canonicalize_edges(raw_edges, src_col, dst_col), "edges")
    while not _is_star_forest(edges):
        edges = write_work_table(_move_up(edges), "edges")
    members = edges.select(col("high").alias("node"), col("low").alias("component"))
    roots = members.select(col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("end", "node"))
    unconverged = (F.max("end") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _move_up(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low").alias("above_high"))
    low_parents = parents.select(
        col("high").alias("low"), col("above_high").alias("above_low")
    )
    with_high_parent = write_work_table(
        salted_join(edges, parents, ["high"], spread_by="low"), "edges"
    )
    with_parents = salted_join(
        with_high_parent, low_parents, ["low"], "left", spread_by="high"
    )

    # An edge from a node to its own parent keeps that node as an endpoint so it stays in the graph.
    is_parent_edge = col("low") == col("above_high")
    rewired = with_parents.select(
        when(is_parent_edge, col("high")).otherwise(col("above_high")).alias("one"),
        coalesce("above_low", "low").alias("other"),
    )
    return _canonicalize_edges(rewired, "one", "other")


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from ``high`` to ``low``, dropping self-loops and duplicates."""
    endpoints = [
        greatest(src_col, dst_col).alias("high"),
        least(src_col, dst_col).alias("low"),
    ]
    return edges.where(col(src_col) != col(dst_col)).select(endpoints).distinct()
