"""Quantile binning of features, with bin edges computed once from the full training set."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit

from panelforge.functions.batches import rebatch_to_tables
from panelforge.functions.numeric import finite_or_null
from panelforge.model.matrices import cast_to_doubles
from panelforge.operators.distributions import (
    ROW_COUNT,
    COLUMN_NAME,
    COLUMN_VALUE,
    ValueCounts,
)
from panelforge.operators.ordering import add_prefix_sums
from panelforge.session import batches_by_rows
from panelforge.sources.scratch import materialize, scratch_scope

BINNED = "binned"

PARTIAL_COUNTS_SCHEMA = "position int, value double, count long"

# Number of candidate quantiles per bin from which the edges are selected.
RESOLUTION_FACTOR = 8

# Rows per batch when a task counts values.
COUNTED_ROWS = 131_072


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges per feature. Edge n is the inclusive upper bound of bin n (1-based)."""

    edges: dict[str, list[float]]

    @classmethod
    @scratch_scope()
    def of(cls, rows: DataFrame, features: Sequence[str], max_bins: int) -> Bins:
        """Compute roughly equal-frequency bins. Exact counts make them partitioning-independent."""
        return cls.of_counts(count_feature_values(rows, features), features, max_bins)

    @classmethod
    @scratch_scope()
    def of_counts(
        cls, counts_df: DataFrame, features: Sequence[str], max_bins: int
    ) -> Bins:
        """Compute bins from existing value counts, as returned by ``count_feature_values``."""
        named_counts_df = counts_df.select(
            lit(list(features))[col("position")].alias(COLUMN_NAME),
            finite_or_null(col("value")).alias(COLUMN_VALUE),
            col("count").alias(ROW_COUNT),
        )
        counts = ValueCounts(named_counts_df, tuple(features))
        num_quantiles = max_bins * RESOLUTION_FACTOR
        ranked_df = add_prefix_sums(
            counts.present, {"before": col(ROW_COUNT)}, [COLUMN_VALUE], [COLUMN_NAME]
        )
        start, end = (
            num_quantiles * (col("before") + offset) / col("n")
            for offset in (0, col(ROW_COUNT))
        )
        quantiles_df = counts.with_extents(ranked_df).filter(floor(start) < floor(end))

        # Every bin must span at least half a quantile interval.
        edges = {name: [] for name in features}
        last_rank = dict.fromkeys(features, 0.0)
        for name, value, rank in sorted(
            quantiles_df.select(COLUMN_NAME, COLUMN_VALUE, end).collect()
        ):
            if last_rank[name] + 0.5 <= rank <= num_quantiles - 0.5:
                edges[name].append(value)
                last_rank[name] = rank
        return cls(
            {
                name: _downsample_edges(candidates, max_bins - 1)
                for name, candidates in edges.items()
            }
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add a ``binned`` array column with each feature's bin index."""
        value_cols, bin_cols = (
            [f"{prefix}_of_{name}" for name in self.edges]
            for prefix in ("value", "bin")
        )
        splits = [
            [
                -math.inf,
                -sys.float_info.max,
                *np.nextafter(edges, math.inf).tolist(),
                math.inf,
            ]
            for edges in self.edges.values()
        ]
        numeric_df = rows.withColumns(
            dict(zip(value_cols, cast_to_doubles(list(self.edges))))
        )
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=value_cols,
            outputCols=bin_cols,
            handleInvalid="keep",
        )
        return bucketizer.transform(numeric_df).select(
            *rows.columns, array(*bin_cols).alias(BINNED)
        )


def count_feature_values(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Materialize the ``count`` per feature ``position`` and ``value``. Nulls are counted as -1.

    Each task pre-aggregates whole columns, which is far cheaper than exploding to a row per value.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_to_tables(batches, COUNTED_ROWS):
            for position, column in enumerate(table.columns):
                values, counts = column.value_counts().flatten()
                positions = np.full(len(values), position, np.int32)
                yield pa.record_batch(
                    [positions, values, counts], ["position", "value", "count"]
                )

    numeric_df = rows.select(cast_to_doubles(features))
    with batches_by_rows(rows.sparkSession):
        return merge_partial_counts(
            numeric_df.mapInArrow(count_partition, PARTIAL_COUNTS_SCHEMA)
        )


def merge_partial_counts(partial_counts_df: DataFrame) -> DataFrame:
    """Sum partial counts (``PARTIAL_COUNTS_SCHEMA``) by position and value, and materialize them."""
    counts_df = partial_counts_df.groupBy("position", "value").agg(
        F.sum("count").alias("count")
    )
    return materialize(counts_df, "value-counts")


def _downsample_edges(edges: list[float], max_edges: int) -> list[float]:
    if len(edges) <= max_edges:
        return edges
    return [
        edges[(2 * i + 1) * len(edges) // (2 * max_edges)] for i in range(max_edges)
    ]
