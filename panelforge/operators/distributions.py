"""Exact statistics of numeric columns, all derived from one table of value counts.

Counting distinct values is the only pass over the rows. Partial aggregation collapses hot keys
before the shuffle, and even exact quantiles are cheap to compute from the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from panelforge.functions.numeric import finite_or_null
from panelforge.operators.ordering import add_prefix_sums
from panelforge.sources.scratch import materialize

COLUMN_NAME = "column_name"
COLUMN_VALUE = "column_value"
ROW_COUNT = "row_count"

# Distinguishes and orders 64-bit integers that round to the same double; 0 for other column types.
WHOLE_VALUE = "whole_value"

PERCENTILES = (5, 25, 50, 75, 95)


@dataclass(frozen=True)
class ValueCounts:
    """Value frequencies per column. Null, NaN and infinite values are all counted as null."""

    table: DataFrame
    columns: tuple[str, ...]

    @property
    def present(self) -> DataFrame:
        """The counts of non-missing values."""
        return self.table.filter(col(COLUMN_VALUE).isNotNull())

    def extents(self) -> DataFrame:
        """Return the count (``n``), min (``low``), max (``high``) and ``mean`` per non-empty column."""
        return self.present.groupBy(COLUMN_NAME).agg(
            F.sum(ROW_COUNT).alias("n"),
            F.min(COLUMN_VALUE).alias("low"),
            F.max(COLUMN_VALUE).alias("high"),
            (F.sum(col(COLUMN_VALUE) * col(ROW_COUNT)) / F.sum(ROW_COUNT)).alias(
                "mean"
            ),
        )

    def with_extents(self, df: DataFrame) -> DataFrame:
        """Join ``extents`` onto ``df``, broadcasting it as it has at most one row per column."""
        return df.join(broadcast(self.extents()), COLUMN_NAME, "left")


def exact_value_key(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return the ``COLUMN_VALUE`` and ``WHOLE_VALUE`` expressions that identify a column's value."""
    whole_value = (
        col(column) if dict(df.dtypes)[column] == "bigint" else lit(0).cast("long")
    )
    return finite_or_null(col(column)).alias(COLUMN_VALUE), whole_value.alias(
        WHOLE_VALUE
    )


def unpivot_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``keep`` columns, column name and exact value key."""
    keys_df = df.select(
        *keep, *[struct(*exact_value_key(df, name)).alias(name) for name in columns]
    )
    return keys_df.unpivot(list(keep), list(columns), COLUMN_NAME, "key").select(
        *keep, COLUMN_NAME, "key.*"
    )


def count_values(
    df: DataFrame, columns: Sequence[str], paired: bool = False
) -> ValueCounts:
    """Count the values of several numeric columns in one pass and materialize the result.

    If ``paired``, each value also gets ``rows_<column>``: the number of its rows in which that
    column is not missing.
    """
    paired_columns = columns if paired else ()
    presence_flags = {
        f"has_{name}": finite_or_null(col(name)).isNotNull() for name in paired_columns
    }
    paired_counts = [
        count_if(f"has_{name}").alias(f"rows_{name}") for name in paired_columns
    ]
    values = unpivot_values(
        df.withColumns(presence_flags), columns, keep=list(presence_flags)
    )
    counts = values.groupBy(COLUMN_NAME, COLUMN_VALUE, WHOLE_VALUE).agg(
        F.count("*").alias(ROW_COUNT), *paired_counts
    )
    return ValueCounts(materialize(counts, "value-counts"), tuple(columns))


def _column_names_df(counts: ValueCounts) -> DataFrame:
    names = explode(lit(list(counts.columns))).alias(COLUMN_NAME)
    return counts.table.sparkSession.range(0, 1, 1, 1).select(names)


def summarize_columns(counts: ValueCounts) -> DataFrame:
    """Compute counts, range, mean and sample-corrected stddev, skewness and kurtosis per column."""
    value = col(COLUMN_VALUE)
    count = col(ROW_COUNT)
    deviation = value - col("mean")
    count_exprs = {
        "value_count": when(value.isNotNull(), count),
        "missing_count": when(value.isNull(), count),
        "distinct_count": when(value.isNotNull(), 1),
        "zero_count": when(value == 0, count),
        "negative_count": when(value < 0, count),
    }
    stats_df = (
        counts.with_extents(counts.table)
        .groupBy(COLUMN_NAME, "n", "low", "high", "mean")
        .agg(
            *[F.sum(expr).alias(name) for name, expr in count_exprs.items()],
            *[F.sum(count * deviation**k / col("n")).alias(f"m{k}") for k in (2, 3, 4)],
        )
    )
    n = col("n").cast("double")
    m2 = col("m2")
    m3 = col("m3")
    m4 = col("m4")
    has_variance = col("low") < col("high")
    skew = sqrt(n * (n - 1)) / (n - 2) * try_divide(m3, m2**1.5)
    kurtosis = (
        (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * try_divide(m4, m2**2) - 3 * (n - 1))
    )
    stddev = when(has_variance, sqrt(m2 * n / (n - 1))).otherwise(0.0)
    return (
        _column_names_df(counts)
        .join(stats_df, COLUMN_NAME, "left")
        .select(
            COLUMN_NAME,
            *[coalesce(name, lit(0)).alias(name) for name in count_exprs],
            col("low").alias("min_value"),
            col("high").alias("max_value"),
            when(has_variance, col("mean")).otherwise(col("low")).alias("mean_value"),
            when(n >= 2, stddev).alias("stddev_value"),
            when(has_variance & (n >= 3), skew).alias("skew_value"),
            when(has_variance & (n >= 4), kurtosis).alias("excess_kurtosis"),
        )
    )


def quantiles(
    counts: ValueCounts, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact quantiles with linear interpolation; null for a column without values."""
    ranked = add_prefix_sums(
        counts.present,
        {"start": col(ROW_COUNT)},
        [COLUMN_VALUE, WHOLE_VALUE],
        [COLUMN_NAME],
    )
    # Keep positions in integer hundredths so that rounding errors cannot select the wrong neighbour.
    position_hundredths = (col("n") - 1) * col("pct")
    position = call_function("div", position_hundredths, lit(100))

    def contains_position(index: Column) -> Column:
        return index.between(col("start"), col("start") + col(ROW_COUNT) - 1)

    pct = explode(lit(list(percentiles)))
    neighbours = (
        counts.with_extents(ranked)
        .withColumn("pct", pct)
        .filter(contains_position(position) | contains_position(position + 1))
        .groupBy(
            COLUMN_NAME, "pct", (position_hundredths % 100 / 100).alias("fraction")
        )
        .agg(F.min(COLUMN_VALUE).alias("below"), F.max(COLUMN_VALUE).alias("above"))
    )
    quantile = col("below") + (col("above") - col("below")) * col("fraction")
    return (
        _column_names_df(counts)
        .withColumn("pct", pct)
        .join(neighbours, [COLUMN_NAME, "pct"], "left")
        .select(COLUMN_NAME, "pct", quantile.alias("quantile_value"))
    )


def top_values(counts: ValueCounts, k: int = 10) -> DataFrame:
    """Return each column's k most frequent values, breaking ties by the smaller value.

    Spark applies the limit within each task first, so at most k rows per task and column are shuffled.
    """
    frequency_window = Window.partitionBy(COLUMN_NAME).orderBy(
        desc(ROW_COUNT), COLUMN_VALUE, WHOLE_VALUE
    )
    return (
        counts.present.withColumn("frequency_rank", row_number().over(frequency_window))
        .filter(col("frequency_rank") <= k)
        .transform(counts.with_extents)
        .select(
            COLUMN_NAME,
            "frequency_rank",
            COLUMN_VALUE,
            ROW_COUNT,
            (col(ROW_COUNT) / col("n")).alias("row_share"),
        )
    )


def extreme_values(counts: ValueCounts, k: int = 5) -> DataFrame:
    """Return each column's k ``lowest`` and k ``highest`` distinct values; rank 1 is most extreme."""

    def select_top_k(label: str, order: Callable[[str], Column]) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(COLUMN_NAME).orderBy(
                order(COLUMN_VALUE), order(WHOLE_VALUE)
            )
        )
        return counts.present.select(
            COLUMN_NAME,
            lit(label).alias("extreme"),
            rank.alias("extreme_rank"),
            COLUMN_VALUE,
            ROW_COUNT,
        ).filter(col("extreme_rank") <= k)

    return select_top_k("lowest", asc).union(select_top_k("highest", desc))


def histograms(counts: ValueCounts, bins: int = 10) -> DataFrame:
    """Count values in equal-width bins, including empty bins. A constant column has a single bin."""
    low = col("low")
    value_range = col("high") - col("low")
    last_bin = when(value_range > 0, bins - 1).otherwise(0)
    bin_index = least(
        floor(try_divide(bins * (col(COLUMN_VALUE) - low), value_range)), last_bin
    )
    binned_counts = counts.with_extents(counts.present).withColumn(
        "bin_no", bin_index.cast("int")
    )
    all_bins = counts.extents().withColumn(
        "bin_no", explode(sequence(lit(0), last_bin))
    )
    return (
        binned_counts.unionByName(
            all_bins.withColumn(ROW_COUNT, lit(0)), allowMissingColumns=True
        )
        .groupBy(
            COLUMN_NAME,
            "bin_no",
            (low + col("bin_no") * value_range / bins).alias("bin_low"),
            (low + (col("bin_no") + 1) * value_range / bins).alias("bin_high"),
        )
        .agg(F.sum(ROW_COUNT).alias(ROW_COUNT))
    )
