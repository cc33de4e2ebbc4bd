"""Ranks and running totals over groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from panelforge import limits
from panelforge.operators.joins import lookup_join
from panelforge.sources.scratch import materialize


def _exclusive_prefix_sum(
    weight: Column, by: Sequence[str], order: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(preceding_window), lit(0))


def add_prefix_sums(
    table: DataFrame,
    weights: Mapping[str, Column],
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of each named weight: its sum over the group's preceding rows.

    ``order`` must be unique within a group. A plain window is used only if the row count is small.
    """
    row_count = table.count()
    if row_count > limits.SMALL_TABLE_ROWS.of(table.sparkSession):
        return _add_range_partitioned_prefix_sums(table, row_count, weights, order, by)
    return table.withColumns(
        {
            name: _exclusive_prefix_sum(weight, by, order)
            for name, weight in weights.items()
        }
    )


def _add_range_partitioned_prefix_sums(
    table: DataFrame,
    row_count: int,
    weights: Mapping[str, Column],
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute prefix sums per range partition, offset by the totals of the preceding partitions.

    The partitions are materialized because range bounds are sampled and could change if recomputed.
    """
    spark = table.sparkSession
    partitioned_df = table.repartitionByRange(
        limits.task_count(spark, row_count), *by, *order
    )
    materialized_df = materialize(
        partitioned_df.withColumn("_slice", spark_partition_id()), "slices"
    )
    partition_keys = [*by, "_slice"]
    offsets_df = (
        materialized_df.groupBy(*partition_keys)
        .agg(*[F.sum(weight).alias(name) for name, weight in weights.items()])
        .withColumns(
            {name: _exclusive_prefix_sum(col(name), by, ["_slice"]) for name in weights}
        )
    )
    prefix_sums = {
        name: col(name) + _exclusive_prefix_sum(weight, partition_keys, order)
        for name, weight in weights.items()
    }
    return (
        materialized_df.join(offsets_df, partition_keys)
        .withColumns(prefix_sums)
        .select(*table.columns, *weights)
    )


def add_row_numbers(
    table: DataFrame, output_column: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add zero-based row numbers per group. ``order`` must be unique within a group."""
    return add_prefix_sums(table, {output_column: lit(1)}, order, by)


def label_encode(table: DataFrame, input_column: str, output_column: str) -> DataFrame:
    """Add ``output_column``: the zero-based dense rank of each row's ``input_column`` value.

    Strings sort by code point. Nulls get a null code and do not affect the numbering.
    """
    distinct_df = table.select(input_column).dropna().distinct()
    ranked_df = _add_range_partitioned_prefix_sums(
        distinct_df, table.count(), {output_column: lit(1)}, [input_column]
    )
    codes_df = materialize(ranked_df, "codes")
    return lookup_join(table, codes_df, [input_column]).select(
        *table.columns, output_column
    )
