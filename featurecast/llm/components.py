"""Distributed connected components, computed without collecting edges to the driver."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.operators.lookup import lookup_join
from featurecast.runtime.scratch import materialize

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 2**18


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce edges (``node``, ``parent``) to one edge from each node to its component's root.

    The root is the smallest node in the component and has no row of its own. Each iteration
    contracts every partition's edges into stars, which removes all cycles within the partition.
    Pointer jumping then redirects edges to their grandparent, halving path lengths, and edges are
    repartitioned by node to colocate a node's conflicting parents. Edges are never partitioned by
    parent, so a giant component stays spread over all tasks and does not cause skew.
    """
    edges = materialize(edges.select("node", "parent"))
    n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
    # Edges in the same input partition tend to share nodes, so the first pass preserves locality.
    can_coalesce = n_tasks <= edges.rdd.getNumPartitions()
    partitioned = (
        edges.coalesce(n_tasks)
        if can_coalesce
        else edges.repartition(n_tasks, "node", "parent")
    )
    while True:
        edges = materialize(partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA))
        if n_tasks == 1 or (unresolved := _find_unresolved_nodes(edges)).isEmpty():
            return edges
        joined = lookup_join(edges, unresolved, "parent", "node")
        partitioned = joined.selectExpr("node", "coalesce(above, parent)").repartition(
            n_tasks, "node"
        )


def _find_unresolved_nodes(edges: DataFrame) -> DataFrame:
    """Return each child node in multiple edges as ``parent``, with its smallest parent as ``above``."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (parent, above)"
    )
    degrees = endpoints.groupBy("parent").agg(
        F.min("above").alias("above"), F.count("*").alias("n")
    )
    return materialize(degrees.filter("above IS NOT NULL AND n > 1").drop("n"))


def _contract_edges(batches):
    """Replace a partition's edges with one from each node to the smallest in its local component."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    nodes, edges = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    has_parent = nodes[roots] != nodes
    yield pa.record_batch(
        [nodes[has_parent], nodes[roots[has_parent]]], ["node", "parent"]
    )
