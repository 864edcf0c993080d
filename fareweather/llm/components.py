"""Distributed connected components for graphs that are too large for one machine.

Edges are sorted by node and split into blocks of bounded size, so even a high-degree node is spread
across blocks. Each block finds its local components and labels each with its node of lowest random
priority. Nodes that span blocks connect those labels to form the next, smaller graph. This is
randomised contraction (Bögeholz, Brand and Todor, ICDE 2020), which takes a logarithmic
number of iterations.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, explode, min_by

from fareweather.llm.tasks import Batches, Columns, coalesce_batches, map_batches
from fareweather.sources.scratch import keeps_only_result, materialize

EDGES_PER_BLOCK = 500_000


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``0 .. num_nodes - 1`` with the smallest node in its component."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _contract_edges(batches: Batches, step: int, block_links: int) -> Iterator[Columns]:
    # An odd multiplier permutes the 64-bit integers, so every node gets a unique priority.
    multiplier, xor_mask = np.random.default_rng(step).integers(1 << 62, size=2) | 1
    for block in coalesce_batches(batches, block_links):
        src = block["node"].to_numpy()
        dst = block["other"].to_numpy()
        nodes = np.concatenate([src, dst])
        priorities, first_idx, inverse = np.unique(
            (nodes ^ xor_mask) * multiplier, return_index=True, return_inverse=True
        )
        left, right = np.split(inverse, 2)
        roots = label_components(len(first_idx), left, right)
        # Each edge appears in both directions. Emitting the destination for just one of them
        # preserves connectivity and avoids doubling the edges.
        output = np.union1d(left, right[src < dst])
        yield nodes[first_idx[output]], nodes[first_idx[roots[output]]], priorities[
            roots[output]
        ]


@keeps_only_result
def connected_components(
    links: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``(node, component)`` for edges ``(node, other)`` between non-null 64-bit node ids.

    Each component is labelled with an arbitrary one of its nodes.
    """
    links = materialize(links.select("node", "other"))
    mappings = []
    while edge_count := links.count():
        symmetric_edges = links.union(links.select("other", "node"))
        sorted_edges = symmetric_edges.repartitionByRange(
            math.ceil(2 * edge_count / block_links), "node", "other"
        ).sortWithinPartitions("node", "other")
        local_components = map_batches(
            sorted_edges,
            partial(_contract_edges, step=len(mappings), block_links=block_links),
            "node bigint, root bigint, priority bigint",
        )
        # A node has at most one root per block.
        mapping = materialize(
            local_components.groupBy("node").agg(
                min_by("root", "priority").alias("component"),
                collect_set("root").alias("roots"),
            )
        )
        mappings.append(mapping.select("node", "component"))
        links = mapping.select(
            col("component").alias("node"), explode("roots").alias("other")
        )
        links = links.filter(col("node") != col("other"))

    labels = mappings.pop() if mappings else links.toDF("node", "component")
    for mapping in reversed(mappings):
        # Both sides come directly from a shuffle, so AQE can handle skew from a giant component.
        labels = mapping.join(
            labels.toDF("component", "later"), "component", "left"
        ).select("node", coalesce("later", "component").alias("component"))
    return labels
