"""Distributed connected components for graphs too large for a single machine.

Alternates two steps, following Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each task
contracts its partition's edges into stars, then a salted join repoints every edge to its root's root (pointer jumping).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from shelfcast.llm.groups import join_groups, summarize_groups
from shelfcast.llm.tasks import Batches, map_batches
from shelfcast.sources.scratch import materialize

_EDGE_SCHEMA = "node long, root long"
_EDGES_AT_ONCE = 1_000_000


def with_component_minimum(
    nodes: DataFrame, links: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum ``value_col`` in each ``node``'s connected component, including itself."""
    with_roots = nodes.join(component_roots(links), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    minimums = summarize_groups(
        with_roots, ["root"], "node", F.min(value_col).alias(output_col)
    )
    return join_groups(with_roots, minimums, ["root"], "node").drop("root")


def component_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    ``links`` has long columns ``left`` and ``right``. Order, duplicates, self-loops and null endpoints are ignored.
    """
    edges = links.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    # Contract before the first shuffle so that even a high-degree node gets only one edge from each task.
    edges = map_batches(
        edges.filter(col("node") != col("root")), _contract_edges, _EDGE_SCHEMA
    )
    while True:
        edges = materialize(
            map_batches(
                edges.repartition("node").sortWithinPartitions("node"),
                _contract_edges,
                _EDGE_SCHEMA,
            )
        )
        unresolved = _find_unresolved_nodes(edges)
        if unresolved.count() == 0:
            return edges
        joined = join_groups(edges, unresolved, ["root"], "node")
        edges = joined.select("node", coalesce("onward", "root").alias("root"))


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a union-find forest where ``roots[i]`` is the smallest index connected to ``i``."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def _find_unresolved_nodes(edges: DataFrame) -> DataFrame:
    """Map nodes that have multiple roots, or both have and are a root, to their smallest (``root`` to ``onward``)."""
    outgoing = edges.select(col("node").alias("root"), col("root").alias("onward"))
    endpoints = edges.unionByName(outgoing, allowMissingColumns=True)
    stats = summarize_groups(
        endpoints,
        ["root"],
        "node",
        F.min("onward").alias("onward"),
        count("*").alias("degree"),
    )
    return stats.filter(col("onward").isNotNull() & (col("degree") > 1))


def _contract_edges(batches: Batches) -> Batches:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= _EDGES_AT_ONCE:
            star_edges = _to_star_edges(buffer)
            # Carry over the last edge: in sorted input, its node may have more edges that must be merged with it.
            buffer, edge_count = [star_edges[-1:]], 1
            yield star_edges[:-1]
    if edge_count:
        yield _to_star_edges(buffer)


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[name].to_numpy() for name in ("node", "root") for batch in batches]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[union_components(np.arange(len(nodes)), *np.split(indices, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
