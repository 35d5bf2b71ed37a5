"""Cluster linked near-duplicates into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from aisleseat.operators.components import connected_components
from aisleseat.operators.joins import salted_join
from aisleseat.operators.staging import write_work_table


def union_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge links into a union-find forest that maps each node to the smallest node in its tree.

    This lets a task emit one link per node instead of every matching pair in a cluster.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    ``nodes`` has one row per ``node``, and each row of ``links`` connects a ``node`` to a ``root``.
    """
    components = connected_components(links, "node", "root")
    linked_nodes = write_work_table(
        components.join(nodes.select("node", "first_id"), "node"), "linked"
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = salted_join(
        linked_nodes, component_ids, ["component"], spread_by="node"
    )
    return nodes.join(
        assignments.select("node", "component_id"), "node", "left"
    ).withColumn("component_id", coalesce("component_id", "first_id"))
