"""Per-feature contributions to each prediction, derived from the row's decision paths.

A node's *value* is the tree's expected output for a row that reaches it: the mean of its descendant
leaves, weighted by training row count. Each split on a path attributes the change in that value to
its feature. All rows that reach a leaf share the same contributions, so these are computed once per
leaf and then summed over each row's leaves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, posexplode

from panelforge.model.forest import Forest, Tree
from panelforge.model.matrices import feature_array


def explain_predictions(forest: Forest, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the value and contribution of each ``feature`` for each row. ``key`` must be unique.

    A row's contributions plus the constant ``baseline`` sum to its prediction. The input is scanned
    twice, so materialize it first if it is expensive to compute.
    """
    leaf_contributions_fn = partial(path_credits, features=forest.features)
    leaves_df = forest.leaves(df, key, leaf_contributions_fn, pa.list_(pa.float64()))
    sums = [F.sum(col("leaf")[position]) for position in range(len(forest.features))]
    contributions_df = leaves_df.groupBy(*key).agg(array(*sums).alias("contributions"))
    values_df = df.select(*key, feature_array(forest.features).alias("values"))
    position = col("position")
    return (
        values_df.join(contributions_df.hint("merge"), list(key))
        .select(
            *key,
            "contributions",
            posexplode("values").alias("position", "feature_value"),
        )
        .select(
            *key,
            lit(list(forest.features))[position].alias("feature"),
            "feature_value",
            col("contributions")[position].alias("contribution"),
            lit(compute_baseline(forest)).alias("baseline"),
        )
    )


def compute_baseline(forest: Forest) -> float:
    """Return the expected prediction: the base value plus the value of each tree's root."""
    return forest.base_value + sum(
        node_values(tree)[1] for tree in forest.trees.values()
    )


def node_values(tree: Tree) -> dict[int, float]:
    """Return each node's value, using 0 for null-valued leaves and splits with no training rows."""
    row_counts = tree.totals(lambda leaf: leaf.train_rows)
    weighted_sums = tree.totals(lambda leaf: leaf.train_rows * (leaf.leaf_value or 0.0))
    means = {
        node_id: weighted_sums[node_id] / row_counts[node_id]
        for node_id in row_counts
        if row_counts[node_id]
    }
    return {
        node_id: means.get(node_id, 0.0) if node.feature else node.leaf_value or 0.0
        for node_id, node in tree.nodes.items()
    }


def path_credits(tree: Tree, features: Sequence[str]) -> list[list[float] | None]:
    """Return the per-feature contributions along each leaf's path, and None for split nodes."""
    values = node_values(tree)
    contributions = {1: dict.fromkeys(features, 0.0)}
    for node_id, node in tree.nodes.items():
        for child_id in (2 * node_id, 2 * node_id + 1) if node.feature else ():
            contributions[child_id] = contributions[node_id].copy()
            contributions[child_id][node.feature] += values[child_id] - values[node_id]
    return [
        None if node.feature else list(contributions[node_id].values())
        for node_id, node in tree.nodes.items()
    ]


def summarize_contributions(contributions_df: DataFrame) -> DataFrame:
    """Return each feature's mean absolute contribution and mean signed contribution."""
    return contributions_df.groupBy("feature").agg(
        avg(F.abs("contribution")).alias("mean_absolute_contribution"),
        avg("contribution").alias("mean_contribution"),
    )
