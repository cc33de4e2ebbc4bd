"""Exact partial dependence of a model's predictions on each feature.

A feature's curve gives the mean prediction when that feature is set to a given value in every row
and the other features are unchanged (Friedman, "Greedy Function Approximation", 2001). For trees it
is a step function that changes only at the feature's split thresholds.

Rescoring all rows for each step would take thousands of passes. However, a modified row can only
reach leaves whose path accepts the new value and is not blocked by any other feature. A single pass
therefore counts, per leaf, the rows that are blocked by at most one feature. All curves are derived
from these counts, whose number is bounded by the model size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, posexplode, size, sqrt

from panelforge.model.forest import Forest, Tree
from panelforge.model.matrices import feature_array
from panelforge.sources.tables import create_small_df

PARTIAL_DEPENDENCE_SCHEMA = """feature string, step int, above double, up_to double, row_count long,
    mean_prediction double, effect double"""

Thresholds = Mapping[str, list[float]]


def partial_dependence(forest: Forest, df: DataFrame) -> DataFrame:
    """Compute each ``feature``'s partial dependence curve, with one row per ``step`` (0-based).

    A step covers the interval (``above``, ``up_to``]. The outermost bounds are null, so an unused
    feature has a single unbounded step. ``row_count`` is the number of input rows in the step, and
    ``effect`` is its ``mean_prediction`` minus that of the unmodified rows. Null features and leaf
    values are handled as in ``Forest.predict``, and empty input gives empty output. The input is
    scanned twice, so materialize it first if it is expensive to compute.
    """
    thresholds = get_split_thresholds(forest)
    records = []
    counts = _count_rows_per_step(df, thresholds)
    if total_rows := counts[forest.features[0]].sum():
        original_sum, deltas = _sum_predictions(forest, df, thresholds)
        mean = float(forest.base_value + original_sum / total_rows)
        for name, feature_thresholds in thresholds.items():
            for step, bounds in enumerate(pairwise([None, *feature_thresholds, None])):
                effect = float(deltas[name][step] / total_rows)
                records.append(
                    (
                        name,
                        step,
                        *bounds,
                        int(counts[name][step]),
                        mean + effect,
                        effect,
                    )
                )
    return create_small_df(df.sparkSession, records, PARTIAL_DEPENDENCE_SCHEMA)


def summarize_dependence(curves_df: DataFrame) -> DataFrame:
    """Return the ``spread`` and ``swing`` of each feature's curve over its non-empty steps.

    ``spread`` is the row-weighted standard deviation of the effect, which ranks features without
    needing a target. ``swing`` is the range of the effect (max minus min).
    """
    row_count = col("row_count")
    effect = col("effect")
    mean, mean_square = (
        F.sum(row_count * effect**power) / F.sum(row_count) for power in (1, 2)
    )
    stddev = sqrt(greatest(mean_square - mean**2, lit(0.0))).alias("spread")
    effect_range = (F.max(effect) - F.min(effect)).alias("swing")
    return curves_df.filter(row_count > 0).groupBy("feature").agg(stddev, effect_range)


def get_split_thresholds(forest: Forest) -> Thresholds:
    """Return each feature's distinct split thresholds in ascending order."""
    thresholds = {name: set() for name in forest.features}
    for tree in forest.trees.values():
        for node in tree.nodes.values():
            if node.feature:
                thresholds[node.feature].add(node.threshold)
    return {name: sorted(values) for name, values in thresholds.items()}


def _get_node_step_ranges(
    tree: Tree, thresholds: Thresholds
) -> dict[int, dict[str, slice]]:
    """Map each node to the range of steps that reach it, for each feature tested on its path."""
    step_ranges = {1: {}}
    for node_id, node in tree.nodes.items():
        if name := node.feature:
            steps = step_ranges[node_id].get(name, slice(0, len(thresholds[name]) + 1))
            split_idx = bisect_right(thresholds[name], node.threshold)
            split_idx = min(max(split_idx, steps.start), steps.stop)
            step_ranges[2 * node_id] = step_ranges[node_id] | {
                name: slice(steps.start, split_idx)
            }
            step_ranges[2 * node_id + 1] = step_ranges[node_id] | {
                name: slice(split_idx, steps.stop)
            }
    return step_ranges


def _sum_predictions(
    forest: Forest, df: DataFrame, thresholds: Thresholds
) -> tuple[float, dict[str, np.ndarray]]:
    """Return the sum of leaf values over the unmodified rows, and its delta per feature and step."""
    original_sum = 0.0
    deltas = {name: np.zeros(len(values) + 1) for name, values in thresholds.items()}
    if not forest.trees:
        return original_sum, deltas
    sort_keys = [(name, "ascending") for name in ("tree_no", "leaf", "feature")]
    leaf_counts = forest.rows_in_reach(df).toArrow().sort_by(sort_keys)
    for tree_no, counts in groupby(
        zip(*leaf_counts.to_pydict().values()), itemgetter(0)
    ):
        tree = forest.trees[tree_no]
        step_ranges = _get_node_step_ranges(tree, thresholds)
        for _, leaf_id, blocking_feature, count in counts:
            leaf_sum = count * (tree.nodes[leaf_id].leaf_value or 0.0)
            if blocking_feature:
                deltas[blocking_feature][
                    step_ranges[leaf_id][blocking_feature]
                ] += leaf_sum
            else:
                original_sum += leaf_sum
                for name, steps in step_ranges[leaf_id].items():
                    deltas[name][: steps.start] -= leaf_sum
                    deltas[name][steps.stop :] -= leaf_sum
    return original_sum, deltas


def _count_rows_per_step(
    df: DataFrame, thresholds: Thresholds
) -> dict[str, np.ndarray]:
    schema = "position int, thresholds array<double>"
    thresholds_df = create_small_df(
        df.sparkSession, list(enumerate(thresholds.values())), schema
    )
    step = size(F.filter("thresholds", lambda threshold: threshold < col("value")))
    step_counts_df = (
        df.select(
            posexplode(feature_array(list(thresholds))).alias("position", "value")
        )
        .groupBy("position", "value")
        .count()
        .join(broadcast(thresholds_df), "position")
        .groupBy("position", step.alias("step"))
        .sum("count")
    )
    counts = [np.zeros(len(values) + 1, np.int64) for values in thresholds.values()]
    for position, step_idx, count in step_counts_df.collect():
        counts[position][step_idx] = count
    return dict(zip(thresholds, counts))
