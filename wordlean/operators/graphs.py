"""Connected components of a graph whose nodes are ``bigint`` ids.

Edges are partitioned into chunks of bounded size, and each task contracts its chunk to stars. Stars
from different chunks are then merged by the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of steps grows with the logarithm
of a component's size rather than with its diameter, and the edge count never increases.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlean.operators.joins import join_lookup
from wordlean.session import store


def _contract_local_components(edges: DataFrame, n_chunks: int) -> DataFrame:
    """Link each ``node`` directly to the minimum id reachable within its chunk, as ``other``."""

    def contract_to_stars(chunk: pa.Table) -> pa.Table:
        node_ids, endpoints = np.unique(
            [chunk["node"], chunk["other"]], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(node_ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        is_leaf = node_ids[root] != node_ids
        return pa.table({"node": node_ids[is_leaf], "other": node_ids[root][is_leaf]})

    chunked_edges = edges.withColumn(
        "chunk", F.pmod(F.xxhash64("node", "other"), n_chunks)
    )
    return chunked_edges.groupBy("chunk").applyInArrow(
        contract_to_stars, "node bigint, other bigint"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least`` to each edge: the minimum id among its ``node`` and that node's neighbours."""
    min_id = F.least(F.min("other"), "node").alias("least")
    degree = F.count("*").alias("degree")
    return join_lookup(
        edges, edges.groupBy("node").agg(min_id, degree), ["node"], key_rows="degree"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node's higher-id neighbours to the minimum id in its neighbourhood."""
    bidirectional_edges = edges.union(edges.select("other", "node"))
    higher_neighbours = _with_min_neighbour(bidirectional_edges).where(
        F.col("other") > F.col("node")
    )
    return higher_neighbours.select("other", "least").toDF("node", "other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Relink each node and its lower-id neighbours to the minimum id among them."""
    endpoints = _with_min_neighbour(edges).select(
        F.explode(F.array("node", "other")), "least"
    )
    return (
        endpoints.toDF("node", "other")
        .where(F.col("node") != F.col("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a lower id has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "other")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("side") == 0) & (F.col("degree") > 1)).isEmpty()


def connected_components(
    edge_list: DataFrame, edges_per_chunk: int = 2_000_000
) -> DataFrame:
    """Return each node's ``id`` and ``component`` for a two-column edge list without self-loops.

    A component is identified by its minimum node id.
    """
    edges = store(edge_list.toDF("node", "other"))
    edges = store(
        _contract_local_components(
            edges, max(1, math.ceil(edges.count() / edges_per_chunk))
        )
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    roots = edges.select("other", F.col("other").alias("component")).distinct()
    return edges.toDF("id", "component").union(roots)
