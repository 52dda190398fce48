"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.reshape import stack_rows
from tallyhouse.sources.scratch import stage

EDGES_PER_TASK = 100_000
_HASH_LENGTH = 8


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node from 0 to ``num_nodes - 1`` to the smallest node in its component, given edges ``(src, dst)``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the smallest node it is connected to by the edges of one partition."""
    edge_batches = list(batches)
    if not edge_batches:
        return
    endpoint_ids, nodes = pd.factorize(
        pd.concat([batch[name] for name in ("a", "b") for batch in edge_batches]),
        sort=True,
    )
    root = find_component_roots(*np.split(endpoint_ids, 2), len(nodes))
    yield pd.DataFrame({"node": nodes, "root": nodes[root]})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the string edges ``(a, b)`` with its ``component``, identified by one of its nodes.

    The graph is contracted iteratively. Edges are range-partitioned into partitions of bounded size, which co-locates
    a node's edges unless it is a hot key. Each task finds its local components, every node is assigned the
    smallest root that any task found for it, and conflicting roots become the edges of the next, smaller
    graph. Nodes are ordered by hash, so even a chain of increasing ids halves with every iteration.
    Iteration stops once the remaining edges fit in a single task.
    """
    both_directions = stack_rows(
        [{"a": F.col("a"), "b": F.col("b")}, {"a": F.col("b"), "b": F.col("a")}]
    )
    contractions = []
    edges = stage(
        edges.select(
            *(
                F.concat(F.md5(endpoint).substr(1, _HASH_LENGTH), endpoint).alias(
                    endpoint
                )
                for endpoint in "ab"
            )
        )
    )
    while (num_partitions := 2 * edges.count() // edges_per_task + 1) > 1:
        partitioned_edges = edges.select(both_directions).repartitionByRange(
            num_partitions, "a", "b"
        )
        local_roots = stage(
            partitioned_edges.mapInPandas(_find_local_roots, "node string, root string")
        )
        min_roots = local_roots.groupBy("node").agg(F.min("root").alias("component"))
        contractions.append(min_roots)
        conflicts = join_dimension(local_roots, min_roots, "node", "inner").where(
            "root != component"
        )
        edges = stage(conflicts.select("root", "component").toDF("a", "b").distinct())

    labels = (
        edges.coalesce(1)
        .mapInPandas(_find_local_roots, "node string, root string")
        .toDF("node", "component")
    )
    for contraction in reversed(contractions):
        merged = join_dimension(
            contraction, labels.toDF("component", "merged_into"), "component"
        )
        labels = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels.select(
        *(
            F.substr(name, F.lit(_HASH_LENGTH + 1)).alias(name)
            for name in ("node", "component")
        )
    )
