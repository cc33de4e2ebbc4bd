"""Model-free feature selection by minimum redundancy and maximum relevance (mRMR).

Features are discretized into roughly equal-frequency bins using exact ranks. A single pass then
builds a contingency table for every pair of features and for each feature with the target, from
which mutual information is computed. Only the greedy selection, which needs one value per pair,
runs on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping, ln, when

from panelforge.columns import TARGET
from panelforge.functions.batches import rebatch_to_tables
from panelforge.model.bins import COUNTED_ROWS, count_feature_values
from panelforge.model.matrices import cast_to_doubles
from panelforge.operators.ordering import add_prefix_sums
from panelforge.sources.scratch import materialize, scratch_scope

SELECTED_FEATURES_SCHEMA = (
    "feature string, pick_no int, relevance double, redundancy double"
)

# Round to this many decimals so floating-point summation order cannot split equal values across bins.
DECIMALS = 9

# Scores within this tolerance of the maximum are treated as ties.
TIE_TOLERANCE = 1e-9


class SelectedFeature(NamedTuple):
    """A feature's mutual information with the target and, on average, with earlier selections."""

    feature: str
    pick_no: int
    relevance: float
    redundancy: float


@scratch_scope()
def rank_by_information(
    rows: DataFrame, features: Sequence[str], bins: int = 32
) -> list[SelectedFeature]:
    """Rank features greedily, selecting the highest relevance minus redundancy at each step.

    Mutual information is in nats, null features are treated as -1, and each distinct target value
    is its own bin. Ties are broken by feature name. Features with a single bin are excluded, so
    empty input gives an empty list. The input is scanned twice.
    """
    lower_bounds = {
        name: bounds
        for name, bounds in compute_bin_lower_bounds(rows, features, bins).items()
        if len(bounds) > 1
    }
    if not lower_bounds:
        return []
    names = list(lower_bounds)
    mi_matrix = mutual_information(rows, lower_bounds)
    relevance = mi_matrix[-1]
    selected_indices = []
    ranking = []
    while remaining := [i for i in range(len(names)) if i not in selected_indices]:
        redundancy = mi_matrix[selected_indices].sum(axis=0) / max(
            len(selected_indices), 1
        )
        scores = relevance - redundancy
        tied = [
            i for i in remaining if scores[i] >= scores[remaining].max() - TIE_TOLERANCE
        ]
        best = min(tied, key=names.__getitem__)
        selected_indices.append(best)
        metrics = float(relevance[best]), float(redundancy[best])
        ranking.append(SelectedFeature(names[best], len(selected_indices), *metrics))
    return ranking


def compute_bin_lower_bounds(
    rows: DataFrame, features: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Return the minimum value in each bin of each feature, in ascending order.

    A value's bin is the fraction of rows with a smaller value, times ``bins``, rounded down.
    """
    counts_df = count_feature_values(rows, features)
    rounded_df = counts_df.groupBy(
        "position", F.round("value", DECIMALS).alias("rounded")
    ).agg(F.sum("count").alias("count"), F.min("value").alias("value"))
    window_kwargs = {"order": ["rounded"], "by": ["position"]}
    ranked_df = add_prefix_sums(
        materialize(rounded_df, "rounded"), {"smaller": col("count")}, **window_kwargs
    )
    row_count = counts_df.filter("position = 0").agg(F.sum("count")).first()[0] or 1
    bin_idx = expr(f"{bins} * smaller div {row_count}")
    lower_bounds = {name: [] for name in features}
    for position, _, lower_bound in sorted(
        ranked_df.groupBy("position", bin_idx).min("value").collect()
    ):
        lower_bounds[features[position]].append(lower_bound)
    return lower_bounds


def mutual_information(
    rows: DataFrame, lower_bounds: Mapping[str, Sequence[float]]
) -> np.ndarray:
    """Compute the mutual information matrix of the binned features and the target.

    The target is the last row and column. The diagonal is left at 0.
    """
    pair_cols = ["i", "j"]
    x = "x"
    y = "y"
    count = col("count")
    grouped = _compute_joint_counts(rows, lower_bounds).groupingSets(
        [[*pair_cols, x, y], [*pair_cols, x], [*pair_cols, y], pair_cols],
        *pair_cols,
        x,
        y,
    )
    # With S = sum(c * ln(c)) over a grouping set: n * I = S(x, y) + S(total) - S(x) - S(y).
    sign = when(grouping(x) == grouping(y), 1).otherwise(-1)
    terms_df = grouped.agg(F.sum(count).alias("count"), sign.alias("sign"))
    mi_nats = F.sum(col("sign") * count * ln(count)) / F.max(count)
    matrix = np.zeros((len(lower_bounds) + 1,) * 2)
    for i, j, value in terms_df.groupBy(pair_cols).agg(mi_nats).collect():
        matrix[i, j] = matrix[j, i] = max(value, 0.0)
    return matrix


def _compute_joint_counts(
    rows: DataFrame, lower_bounds: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute partial counts of rows in bin ``x`` of column ``i`` and bin ``y`` of column ``j > i``.

    SQL would explode each row into one row per column pair. Instead, each task keeps one dense
    contingency table per pair. The target's cardinality is unbounded, so its counts are emitted
    per batch.
    """
    edges = [np.array(bounds[1:]) for bounds in lower_bounds.values()]
    max_bins = max(map(len, lower_bounds.values()))
    pairs = list(combinations(range(len(edges)), 2))
    index_dtype = np.min_scalar_type(max_bins * max_bins)

    def to_record_batch(i, j, x, y, counts) -> pa.RecordBatch:
        columns = np.broadcast_arrays(i, j, x, y.astype(float), counts)
        return pa.record_batch(
            list(map(np.array, columns)), ["i", "j", "x", "y", "count"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joint_counts = np.zeros((len(pairs), max_bins * max_bins), np.int64)
        for batch in rebatch_to_tables(batches, COUNTED_ROWS):
            *features, target = (column.to_numpy() for column in batch.columns)
            binned = [
                np.searchsorted(feature_edges, values, "right").astype(index_dtype)
                for feature_edges, values in zip(edges, features)
            ]
            row_offsets = [bin_indices * max_bins for bin_indices in binned]
            for counts, (i, j) in zip(joint_counts, pairs):
                counts += np.bincount(row_offsets[i] + binned[j], minlength=len(counts))
            labels, label_indices = np.unique(target, return_inverse=True)
            for i, bin_indices in enumerate(binned):
                counts = np.bincount(label_indices * max_bins + bin_indices)
                cells = np.flatnonzero(counts)
                yield to_record_batch(
                    i,
                    len(edges),
                    cells % max_bins,
                    labels[cells // max_bins],
                    counts[cells],
                )
        pair_indices, cells = np.nonzero(joint_counts)
        i, j = np.array(pairs, np.int64).reshape(-1, 2)[pair_indices].T
        yield to_record_batch(
            i, j, cells // max_bins, cells % max_bins, joint_counts[pair_indices, cells]
        )

    numeric_df = rows.select(cast_to_doubles([*lower_bounds, TARGET]))
    return numeric_df.mapInArrow(
        count_partition, "i long, j long, x long, y double, count long"
    )
