"""Exact Kendall's tau-b over all rows, without pairwise row comparisons.

Ties are derived from the joint counts, so only discordant pairs (ordered one way by x and the other
way by y) need counting. The contingency table cells are range-partitioned by x into *strips* that
each fit in a task, which counts the discordant pairs within its strip. Across strips only the strip
order matters, so the strip ID replaces x, cells with the same key are merged, and x and y are
swapped. Two iterations leave a strip-by-strip grid, which is reduced the same way until it fits in
one task. A heavily skewed value is split across strips like any other range.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from panelforge import limits
from panelforge.functions.inversions import count_in_strip
from panelforge.operators.contingency import JointCounts, X, Y, widen_count
from panelforge.sources.scratch import materialize, scratch_scope
from panelforge.sources.tables import create_small_df

COUNTS = ("concordant", "discordant", "tied_a", "tied_b")

STRIP_SCHEMA = "pair int, x double, x_whole long, y double, y_whole long, rows long, found decimal(38, 0)"

# Strips are sorted in Python memory and cannot spill, so task sizing counts a cell as this many rows.
CELL_WEIGHT = 8


@scratch_scope()
def kendall_tau(counts: JointCounts) -> DataFrame:
    """Compute tau-b and the exact row pair ``COUNTS`` for each pair of columns.

    Rows that are equal in both columns count as tied in each. The counts are decimals because the
    number of pairs overflows 64 bits for billions of rows. Tau is null if either column is constant.
    """
    discordant = _count_discordant_pairs(counts.cells)
    ties = _count_ties(counts)
    results = []
    for pair_id, column_names in counts.pairs.items():
        n, tied_a, tied_b, tied_both = ties.get(pair_id, (0, 0, 0, 0))
        total_pairs = n * (n - 1) // 2
        concordant = total_pairs - (tied_a + tied_b - tied_both) - discordant[pair_id]
        denominator = math.sqrt((total_pairs - tied_a) * (total_pairs - tied_b))
        tau = (concordant - discordant[pair_id]) / denominator if denominator else None
        results.append(
            (*column_names, n, concordant, discordant[pair_id], tied_a, tied_b, tau)
        )
    count_fields = ", ".join(f"{name} decimal(38, 0)" for name in COUNTS)
    schema = f"column_a string, column_b string, row_count long, {count_fields}, tau_b double"
    return create_small_df(counts.cells.sparkSession, results, schema)


def _count_ties(counts: JointCounts) -> dict[int, tuple[int, ...]]:
    """Return each column pair's row count and the number of row pairs tied in x, in y and in both."""
    tables = (counts.margin(X), counts.margin(Y), counts.cells)
    tie_groups = [
        df.select("pair", "rows", lit(n).alias("kind")) for n, df in enumerate(tables)
    ]
    squares = [
        F.sum(when(col("kind") == n, widen_count("rows") * widen_count("rows")))
        for n in range(3)
    ]
    row_count = F.sum(when(col("kind") == 0, col("rows")))
    totals = (
        reduce(DataFrame.union, tie_groups)
        .groupBy("pair")
        .agg(row_count, *squares)
        .collect()
    )
    return {
        pair_id: (n, *[(int(sum_sq) - n) // 2 for sum_sq in sums])
        for pair_id, n, *sums in totals
    }


def _count_discordant_pairs(cells: DataFrame) -> Counter:
    discordant_counts = Counter()
    num_cells = cells.count()
    while num_cells:
        strips = cells.repartitionByRange(
            _choose_strip_count(cells.sparkSession, num_cells), "pair", *X, *Y
        )
        with_strip_id = strips.withColumn("strip", spark_partition_id())
        # Materialize because the partition bounds are sampled and could change on recomputation.
        merged = materialize(
            with_strip_id.mapInArrow(count_in_strip, STRIP_SCHEMA), "strips"
        )
        totals = merged.groupBy("pair").agg(
            F.sum("found"), count("*"), F.min("y") < F.max("y")
        )
        pending_cell_counts = {}
        for pair_id, discordant, cell_count, spans_strips in totals.collect():
            discordant_counts[pair_id] += int(discordant)
            if spans_strips:
                pending_cell_counts[pair_id] = cell_count
        cells = merged.drop("found").filter(col("pair").isin(list(pending_cell_counts)))
        num_cells = sum(pending_cell_counts.values())
    return discordant_counts


def _choose_strip_count(spark: SparkSession, cells: int) -> int:
    """Return the number of strips to partition the cells into.

    The square root cap keeps the strip grid well below the cell count, so the iteration terminates.
    """
    if cells <= limits.SMALL_TABLE_ROWS.of(spark):
        return 1
    return max(
        1, min(limits.task_count(spark, CELL_WEIGHT * cells), math.isqrt(cells) // 4)
    )
