"""Single-pass approximate aggregations for large sales data. Only small sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
    xxhash64,
)

from panelforge.columns import ITEM, MONTH, SALES_ROWS, SHOP
from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.functions.numeric import finite_or_null
from panelforge.operators.distributions import COLUMN_NAME, PERCENTILES, COLUMN_VALUE
from panelforge.operators.monthly import is_history_month

# Partial sketches are first merged into this many buckets, so no single task has to read them all.
MERGE_BUCKETS = 32

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14


def approximate_quantiles(
    sales: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles per month and overall (``scope`` is ``all``), without interpolation."""
    # A KLL sketch of size k has a rank error of about 3 / k at 99% confidence. A 3x safety margin
    # makes the probability of exceeding ``rank_error`` negligible.
    sketch_size = math.ceil(10 / rank_error)
    merged = (
        _sketch_columns(
            sales,
            columns,
            [MONTH],
            lambda value: kll_sketch_agg_double(value, sketch_size),
        )
        .groupingSets([[COLUMN_NAME, MONTH], [COLUMN_NAME]], COLUMN_NAME, MONTH)
        .agg(
            F.sum("n").alias("n"),
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
    )
    probabilities = lit([pct / 100 for pct in percentiles])
    quantiles = kll_sketch_get_quantile_double("sketch", probabilities)
    exploded_quantiles = explode(map_from_arrays(lit(list(percentiles)), quantiles))
    return merged.select("*", exploded_quantiles.alias("pct", "quantile_value")).select(
        coalesce(col(MONTH).cast("string"), lit("all")).alias("scope"),
        COLUMN_NAME,
        "pct",
        col("n").alias("value_count"),
        "quantile_value",
    )


def approximate_grid(
    clean_sales: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the distinct shops, items and pairs per month, and the resulting panel size."""
    keys = {
        "approx_shops": SHOP,
        "approx_items": ITEM,
        "approx_pairs": xxhash64(SHOP, ITEM),
    }

    def estimate_distinct(name: str) -> Column:
        # The estimate of an unmerged HyperLogLog sketch depends on insertion order. Union the
        # sketch with itself so the estimate depends only on the set of values.
        merged = hll_union_agg(name)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(name)

    sketches = [
        hll_sketch_agg(key, DISTINCT_PRECISION).alias(name)
        for name, key in keys.items()
    ]
    return (
        clean_sales.filter(is_history_month(config))
        .groupBy(MONTH, _merge_bucket_id())
        .agg(F.count("*").alias(SALES_ROWS), *sketches)
        .groupBy(MONTH)
        .agg(F.sum(SALES_ROWS).alias(SALES_ROWS), *map(estimate_distinct, keys))
        .withColumn("approx_grid_cells", col("approx_shops") * col("approx_items"))
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column, with estimated counts.

    The estimation error is below ``min_share / 10``. The threshold is lowered by that margin to
    avoid false negatives, so slightly less frequent values may be included.
    """
    error_margin = min_share / 10
    # The frequent-items sketch's error is at most 3.5 / max_tracked of the total count.
    max_tracked = lit(math.ceil(8 / error_margin))
    top_k = lit(math.ceil(2 / min_share))

    def build_sketch(value: Column) -> Column:
        # Adding 0 normalizes -0.0 to 0.0; the sketch would otherwise count them separately.
        return call_function("approx_top_k_accumulate", value + 0.0, max_tracked)

    merged = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_values = call_function("approx_top_k_estimate", merged, top_k)
    return (
        _sketch_columns(df, columns, [], build_sketch)
        .groupBy(COLUMN_NAME)
        .agg(F.sum("n").alias("n"), top_values.alias("top"))
        .select(COLUMN_NAME, "n", inline("top").alias(COLUMN_VALUE, "approx_count"))
        .filter(
            isnotnull(COLUMN_VALUE)
            & (col("approx_count") >= col("n") * (min_share - error_margin))
        )
        .drop("n")
    )


def _merge_bucket_id() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("share")


def _sketch_columns(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    sketch_fn: Callable[[Column], Column],
) -> DataFrame:
    """Build non-empty partial sketches of each column's finite values, with their count ``n``."""
    sketch_structs = []
    for name in columns:
        value = finite_or_null(col(name))
        count = F.count(value).alias("n")
        sketch = sketch_fn(value).alias("sketch")
        sketch_structs.append(struct(lit(name).alias(COLUMN_NAME), count, sketch))
    partial_sketches = df.groupBy(*group_cols, _merge_bucket_id()).agg(
        array(*sketch_structs).alias("parts")
    )
    return partial_sketches.select(*group_cols, inline("parts")).filter(col("n") > 0)
