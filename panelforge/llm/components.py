"""Connected components of a similarity graph, without materialising the full edge list.

The similarity joins first collapse exact duplicates into *nodes*. A task that compares nodes keeps
only a link count per node and a spanning forest, so the row count for a cluster of near-duplicates
is linear in its size rather than quadratic.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    first,
    greatest,
    lit,
)

from panelforge import limits
from panelforge.llm.arrays import column_to_numpy
from panelforge.llm.tasks import hash_group_id, map_groups, store
from panelforge.operators.joins import salted_join

LINK_STATS_SCHEMA = "fingerprint binary, node long, links long, root long"


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where each vertex points directly to its tree's minimum."""
    roots = roots.copy()
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


class LinkAccumulator:
    """Accumulates link counts and a spanning forest for the nodes of one task."""

    def __init__(self, fingerprints: pa.Array, nodes: np.ndarray, copies: np.ndarray):
        self.fingerprints = fingerprints
        self.nodes = nodes
        self.copies = copies
        self.links = np.zeros(len(nodes), np.int64)
        self.roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray) -> None:
        """Add a boolean adjacency matrix between these node indices. Pass each link only once."""
        self.links[left] += adjacency @ self.copies[right]
        self.links[right] += self.copies[left] @ adjacency
        while (
            adjacency := adjacency & (self.roots[left, None] != self.roots[right])
        ).any():
            rows = adjacency.any(axis=1)
            columns = adjacency.any(axis=0)
            self.roots = union_edges(
                self.roots,
                np.concatenate([left[rows], left[adjacency.argmax(axis=0)[columns]]]),
                np.concatenate([right[adjacency.argmax(axis=1)[rows]], right[columns]]),
            )

    def result(self) -> dict:
        """Return one ``LINK_STATS_SCHEMA`` row for each node that has links."""
        linked = np.flatnonzero(self.links)
        return {
            "fingerprint": self.fingerprints.take(linked),
            "node": self.nodes[linked],
            "links": self.links[linked],
            "root": self.nodes[self.roots[linked]],
        }


def deduplicate_by_fingerprint(items: DataFrame, id_column: str) -> DataFrame:
    """Return one row per non-null ``fingerprint``, with its minimum id (``node``) and ``copies``.

    All other columns must be functionally dependent on the fingerprint.
    """
    dependent_columns = [
        name for name in items.columns if name not in (id_column, "fingerprint")
    ]
    return (
        items.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min(id_column).alias("node"),
            count("*").alias("copies"),
            *[first(name).alias(name) for name in dependent_columns],
        )
    )


def assign_components(
    items: DataFrame, id_column: str, nodes: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Replace the items' ``fingerprint`` with ``n_links``, ``component_id`` and ``kept``."""
    node_components = (
        nodes.select("fingerprint", "node", (col("copies") - 1).alias("links"))
        .union(link_stats.drop("root"))
        .groupBy("fingerprint", "node")
        .agg(F.sum("links").alias("n_links"))
        .join(components_from_link_stats(link_stats), "node", "left")
        .select(
            "fingerprint", "n_links", coalesce("root", "node").alias("component_id")
        )
    )
    has_node = col("fingerprint").isNotNull()
    singleton_columns = {"n_links": lit(0).cast("long"), "component_id": col(id_column)}
    return (
        salted_join(items.filter(has_node), node_components, ["fingerprint"], "inner")
        .unionByName(items.filter(~has_node).withColumns(singleton_columns))
        .withColumn("kept", col(id_column).eqNullSafe(col("component_id")))
        .drop("fingerprint")
    )


def components_from_link_stats(link_stats: DataFrame) -> DataFrame:
    """Run ``connected_components`` on the spanning forest edges in ``link_stats``."""
    return connected_components(
        link_stats.filter("node <> root").select("node", "root")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``root``), map each non-root node to its component's minimum node.

    In each iteration, tasks contract their partition of the edges into stars, then pointer jumping
    moves every node to its grandparent. Edges are partitioned by their larger endpoint, so the
    centre of a star does not become a hot key.
    """
    task_rows = limits.TASK_ROWS.of(edges.sparkSession)
    while True:
        n_partitions = max(1, math.ceil(edges.count() / task_rows))
        partitioned = edges.withColumn(
            "share", hash_group_id(n_partitions, greatest("node", "root"))
        )
        stars = store(
            map_groups(
                partitioned.groupBy("share"), _contract_to_stars, "node long, root long"
            ),
            "stars",
        )
        if n_partitions == 1:
            return stars
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "above")
        with_grandparents = store(
            salted_join(stars.distinct(), parents, ["root"], "left"), "jumped"
        )
        n_rows, n_nodes, n_updated = with_grandparents.agg(
            count("*"), count_distinct("node"), count("above")
        ).first()
        edges = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )
        if n_rows == n_nodes and not n_updated:
            return edges


def _contract_to_stars(edges: pa.RecordBatch):
    endpoints = np.concatenate(
        [column_to_numpy(edges["node"]), column_to_numpy(edges["root"])]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = nodes[union_edges(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    yield {"node": nodes[roots < nodes], "root": roots[roots < nodes]}
