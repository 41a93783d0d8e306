"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from contextlib import ExitStack

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from loadlens.execution import checkpoint, staged
from loadlens.operators.groups import join_summary


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, its component's smallest node, given ``node``-``other`` edges.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until only stars remain. The number of iterations
    is logarithmic in the component size, and the edge count never grows. A node's neighbours are never collected,
    and each iteration is staged in the shared directory.
    """
    edges = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) as node", "least(node, other) as root"
    )
    with ExitStack() as stack:
        edges = stack.enter_context(staged(edges.distinct()))
        while True:
            min_neighbours = edges.groupBy(col("node").alias("root")).agg(
                F.min(edges["root"]).alias("lowest")
            )
            large_star_edges = join_summary(edges, min_neighbours, ["root"]).selectExpr(
                "node", "coalesce(lowest, root) as root", "lowest is not null as moved"
            )
            parents = large_star_edges.groupBy("node").agg(
                F.min("root").alias("lowest"),
                expr("any(moved) or min(root) < max(root) as unsettled"),
            )
            unconverged = stack.enter_context(
                staged(parents.filter("unsettled").drop("unsettled"))
            )
            if unconverged.isEmpty():
                return checkpoint(edges)
            small_star_edges = join_summary(
                large_star_edges, unconverged, ["node"]
            ).selectExpr(
                "if(root > lowest, root, node) as node",
                "coalesce(lowest, root) as root",
            )
            edges = stack.enter_context(staged(small_star_edges.distinct()))


def spanning_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    node_ids, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    has_parent = roots != np.arange(len(node_ids))
    return node_ids[has_parent], node_ids[roots[has_parent]]
