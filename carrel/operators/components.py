"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
)

from carrel.operators.joins import join_totals
from carrel.session import materialize

# Number of Arrow batches a task contracts at once: one million edges at the default batch size.
BATCHES_PER_CHUNK = 100
# At or below this count, the remaining edges are moved to one partition and finished in a single pass.
FEW_EDGES = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (a, b) with the minimum node id of its `component`.

    In each pass, every task contracts its local edges, and each node takes the candidate root with the lowest random
    priority as its parent. Edges from its other roots to that parent feed the next pass. Only such parents survive
    a second pass with the same priorities, so the number of passes is logarithmic even for long chains.
    """
    # Rebalancing co-locates edges that share a node so they contract further, while still splitting skewed nodes.
    edges = edges.select("a", "b").hint("rebalance", "a")
    contractions = []
    while True:
        parents = materialize(_choose_parents(edges, seed=len(contractions) // 2))
        contractions.append(parents)
        if not (num_remaining := parents.agg(F.sum(F.size("others"))).first()[0]):
            break
        edges = parents.select(explode("others").alias("a"), col("parent").alias("b"))
        edges = (
            edges.repartition(1)
            if num_remaining <= FEW_EDGES
            else edges.distinct().hint("rebalance", "a")
        )
    # A parent id is only meaningful within its pass, so a finished group is keyed by (depth, parent).
    groups = None
    for depth, parents in reversed(list(enumerate(contractions))):
        group_key = struct(lit(depth).alias("depth"), "parent")
        if groups is None:
            groups = parents.select("node", group_key.alias("group"))
        else:
            joined = parents.join(
                groups.withColumnRenamed("node", "parent"), "parent", "left"
            )
            groups = joined.select("node", coalesce("group", group_key).alias("group"))
    component_ids = groups.groupBy("group").agg(F.min("node").alias("component"))
    return join_totals(groups, component_ids, "group").select("node", "component")


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map nodes 0 to `size` - 1 to the minimum node reachable via the edges (left, right). Runs within one task."""
    root = np.arange(size)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str):
        return xxhash64(node_col, lit(seed))

    prioritized_edges = edges.withColumns(
        {"a_priority": priority("a"), "b_priority": priority("b")}
    )
    roots = prioritized_edges.mapInPandas(_contract_chunks, "node long, root long")
    # A node has at most one root per chunk.
    parent = min_by("root", priority("root"))
    other_roots = array_remove(collect_set("root"), parent)
    return roots.groupBy("node").agg(
        parent.alias("parent"), other_roots.alias("others")
    )


def _contract_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-priority node it is connected to within each chunk of edges."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        priorities = np.concatenate([edges["a_priority"], edges["b_priority"]])
        _, first_indices, inverse = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]
        yield pd.DataFrame(
            {
                "node": nodes,
                "root": nodes[union_find(len(nodes), *np.split(inverse, 2))],
            }
        )
