"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

import numpy as np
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

from tablevec.operators.joins import salted_lookup_join
from tablevec.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for a two-column edge list of node ids.

    A component is labelled with its minimum node id, and that node is omitted from the output. The
    iteration count is logarithmic in the longest path length, the edge count never increases, and
    high-degree nodes are salted to avoid skew.
    """
    pairs = edges.toDF("one", "other").filter(col("one") != col("other"))
    oriented_edges = materialize(
        pairs.select(
            greatest("one", "other").alias("high"), least("one", "other").alias("low")
        ).distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star_step(materialize(_large_star_step(oriented_edges)))
        )
    return oriented_edges.toDF("node", "component")


def local_connected_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `node_count` - 1 with their component's minimum id.

    Runs in memory, to prune edges within a task.
    """
    labels = np.arange(node_count)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((compressed := labels[labels]) != labels).any():
            labels = compressed
    return labels


def _min_neighbors(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(key_alias, "lowest")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to its minimum neighbour."""
    joined = salted_lookup_join(
        edges, _min_neighbors(edges, "low"), ["low"], ["high"], "left"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to its minimum neighbour."""
    joined = salted_lookup_join(
        edges, _min_neighbors(edges, "high"), ["high"], ["low"], "inner"
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high, "lowest").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
