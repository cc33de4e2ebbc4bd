"""Contingency tables and measures of association between categorical columns.

Counting is the only pass over the rows, and partial aggregation collapses hot keys before the
shuffle. Only observed combinations are stored, so each column may have millions of categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
)

from panelforge.operators.distributions import exact_value_key
from panelforge.operators.joins import lookup_join
from panelforge.sources.scratch import materialize
from panelforge.sources.tables import create_small_df

# Exact value keys for the first and second column of a pair.
X, Y = ["x", "x_whole"], ["y", "y_whole"]


def widen_count(column: str) -> Column:
    """Cast a count to decimal, as products of counts overflow 64 bits at about three billion rows."""
    return col(column).cast("decimal(18, 0)")


@dataclass(frozen=True)
class JointCounts:
    """Materialized contingency tables for pairs of columns.

    ``cells`` holds the row count (``rows``) per column pair ID (``pair``) and value combination.
    """

    cells: DataFrame
    pairs: dict[int, tuple[str, str]]

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> JointCounts:
        """Cross-tabulate all pairs of two or more numeric columns, where both values are finite."""
        pairs = dict(enumerate(combinations(columns, 2)))
        cells = []
        for pair_id, (a, b) in pairs.items():
            values = (
                lit(pair_id),
                *exact_value_key(rows, a),
                *exact_value_key(rows, b),
            )
            fields = zip(("pair", *X, *Y), values)
            cells.append(struct(*[value.alias(name) for name, value in fields]))
        non_null_df = rows.select(inline(array(*cells))).filter(
            "x IS NOT NULL AND y IS NOT NULL"
        )
        counts = non_null_df.groupBy("pair", *X, *Y).agg(count("*").alias("rows"))
        return cls(materialize(counts, "joint-counts"), pairs)

    def among(self, columns: Sequence[str]) -> JointCounts:
        """Filter the counts to pairs whose columns are both in ``columns``."""
        pairs = {
            pair_id: pair
            for pair_id, pair in self.pairs.items()
            if set(pair) <= set(columns)
        }
        return JointCounts(self.cells.filter(col("pair").isin(list(pairs))), pairs)

    def margin(self, value_key: Sequence[str]) -> DataFrame:
        """Return each pair's marginal counts by ``value_key``, which is ``X`` or ``Y``."""
        return self.cells.groupBy("pair", *value_key).agg(F.sum("rows").alias("rows"))

    def named(self, stats_df: DataFrame) -> DataFrame:
        """Replace the ``pair`` ID with its column names, filling missing statistics with 0."""
        names = [(pair_id, *pair) for pair_id, pair in self.pairs.items()]
        schema = "pair int, column_a string, column_b string"
        pairs_df = create_small_df(stats_df.sparkSession, names, schema)
        return pairs_df.join(stats_df, "pair", "left").fillna(0).drop("pair")


def categorical_associations(counts: JointCounts) -> DataFrame:
    """Compute chi-square and Cramer's V, with and without Bergsma's bias correction, for each pair.

    Each distinct value is a category. An unobserved combination contributes just its expected count
    to chi-square, so their sum is computed exactly as the total minus the expected counts of the
    observed combinations. Either V is null where its formula would divide by 0.
    """
    cells, margin_totals = counts.cells, []
    for suffix, value_key in (("a", X), ("b", Y)):
        margin = materialize(counts.margin(value_key), "margin")
        renamed = margin.withColumnRenamed("rows", f"rows_{suffix}")
        cells = lookup_join(
            cells, renamed, ["pair", *value_key], key_source=counts.cells
        )
        levels = count("*").alias(f"levels_{suffix}")
        margin_totals.append(
            margin.groupBy("pair").agg(F.sum("rows").alias("n"), levels)
        )
    cells = cells.join(
        broadcast(margin_totals[0].join(margin_totals[1], ["pair", "n"])), "pair"
    )

    n = col("n").cast("double")
    expected = col("rows_a") / n * col("rows_b")
    unobserved_term = (
        widen_count("n") * widen_count("n")
        - F.sum(widen_count("rows_a") * widen_count("rows_b"))
    ) / n
    stats_df = cells.groupBy("pair", "n", "levels_a", "levels_b").agg(
        (F.sum((col("rows") - expected) ** 2 / expected) + unobserved_term).alias(
            "chi_square"
        )
    )

    r = col("levels_a").cast("double")
    k = col("levels_b").cast("double")
    phi_square = try_divide("chi_square", n)
    corrected_phi_square = greatest(
        phi_square - try_divide((r - 1) * (k - 1), n - 1), lit(0.0)
    )
    corrected_denominator = try_divide(
        least((r - 1) * (n - r), (k - 1) * (n - k)), n - 1
    )
    effect_sizes = {
        "cramers_v": sqrt(try_divide(phi_square, least(r, k) - 1)),
        "corrected_v": sqrt(try_divide(corrected_phi_square, corrected_denominator)),
    }
    return (
        counts.named(stats_df)
        .withColumns(effect_sizes)
        .withColumnRenamed("n", "row_count")
    )
