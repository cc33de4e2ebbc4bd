"""Feature screening: correlate the mean at every grain and lag with the target."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from panelforge.columns import (
    CATEGORY,
    CITY,
    CODE_COLUMNS_BY_KEY,
    ITEM,
    MONTH,
    SHOP,
    TARGET,
)
from panelforge.config import Config
from panelforge.functions.numeric import correlation_from_moments
from panelforge.operators.grains import GRAINS
from panelforge.operators.grid import ITEM_KEY
from panelforge.operators.means import ITEM_MEAN, build_mean_lookups
from panelforge.operators.monthly import is_history_month
from panelforge.operators.panel import Panel, join_lookups, entity_window
from panelforge.sources.tables import create_small_df

LAG = "lag_months"

# The aggregate function that merges the partial results of each statistic.
STAT_MERGE_FUNCTIONS = {
    "present": F.sum,
    "positive": F.sum,
    "low": F.min,
    "high": F.max,
    "total": F.sum,
    "squares": F.sum,
    "products": F.sum,
}


def screen_lags(panel: Panel, max_lag: int = 12) -> DataFrame:
    """Compute the missing training row count and target correlation for each grain and lag.

    Missing values count as 0, as in the feature table. The panel is never expanded into rows:
    products with the target only need the cells with sales, and each group mean is weighted by
    its row count, which is the group's shops times its items that are active in both months.
    """
    keys = [(name, lag) for name in (*GRAINS, TARGET) for lag in range(max_lag + 1)]
    keys_df = create_small_df(
        panel.cells.sparkSession, keys, f"grain string, {LAG} int"
    )
    partial_stats = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        _iter_partial_stats(panel, max_lag),
        keys_df,
    )
    merge_exprs = [
        coalesce(merge(name), lit(0)).alias(name)
        for name, merge in STAT_MERGE_FUNCTIONS.items()
    ]
    target_stats = when((col("grain") == TARGET) & (col(LAG) == 0), col("x"))
    stats_df = (
        partial_stats.groupBy("grain", LAG)
        .agg(struct(*merge_exprs).alias("x"))
        .withColumn(
            "y", first(target_stats, ignorenulls=True).over(Window.partitionBy())
        )
        .filter((col("grain") != TARGET) & (col(LAG) > 0))
    )

    x = col("x")
    y = col("y")
    n = col("y.present")

    def has_variance(stats: Column) -> Column:
        return when(stats.positive < n, 0.0).otherwise(stats.low) < stats.high

    pearson = correlation_from_moments(
        x.products - x.total * y.total / n,
        x.squares - x.total * x.total / n,
        y.squares - y.total * y.total / n,
    )
    return stats_df.select(
        "grain",
        LAG,
        (n - x.present).alias("missing_rows"),
        when(has_variance(x) & has_variance(y), pearson).alias("pearson"),
    )


def _iter_partial_stats(panel: Panel, max_lag: int) -> Iterator[DataFrame]:
    """Yield partial aggregates per grain and lag.

    In their inputs, the month is the earlier (lagged) one and a row represents ``count`` panel rows.
    """
    means = build_mean_lookups(panel)
    time_keys = [MONTH, LAG]
    shop_side = panel.grid.shop_side
    shops, items = (
        _expand_by_active_lags(panel, entity, max_lag) for entity in (SHOP, ITEM)
    )
    mean_columns = {name: col(grain.column) for name, grain in GRAINS.items()}

    # Shop-category blocks give every grain's row count; values that vary within a block are summed below.
    categories = (
        items.groupBy(*time_keys, CATEGORY).count().repartition(panel.grid.partitions)
    )
    blocks = join_lookups(
        categories.join(shop_side(shops), time_keys), [means.shop, means.category]
    )
    zero = lit(0.0)
    placeholders = {
        "item": zero,
        "item_city": when(isnotnull(CITY), zero),
        TARGET: zero,
    }
    yield _compute_lag_stats(blocks, mean_columns | placeholders, counts_rows=True)

    by_item = join_lookups(items, [means.item]).join(
        broadcast(shops.groupBy(*time_keys).count()), time_keys
    )
    yield _compute_lag_stats(by_item, {"item": mean_columns["item"]})

    cities = shop_side(shops.groupBy(*time_keys, CITY).count())
    by_city = items.join(means.item_city.table, [*ITEM_KEY, MONTH]).join(
        cities, [*time_keys, CITY]
    )
    yield _compute_lag_stats(by_city, {"item_city": mean_columns["item_city"]})

    sold_cells = panel.sold_cells().filter(_is_training_month(panel.config))
    yield _compute_lag_stats(
        sold_cells.withColumns({LAG: lit(0), "count": lit(1)}), {TARGET: col(TARGET)}
    )

    lagged = panel.grid.by_item(sold_cells).withColumn(
        LAG, explode(lit(list(range(1, max_lag + 1))))
    )
    lagged = join_lookups(lagged.withColumn(MONTH, col(MONTH) - col(LAG)), means)
    matched_df = lagged.dropna(subset=[ITEM_MEAN.column, GRAINS["shop"].column])
    products = {
        name: [F.sum(x * col(TARGET)).alias("products")]
        for name, x in mean_columns.items()
    }
    yield _aggregate_per_grain(matched_df, products)


def _is_training_month(config: Config) -> Column:
    return col(MONTH).between(config.warmup_months, config.valid_month - 1)


def _expand_by_active_lags(panel: Panel, entity: str, max_lag: int) -> DataFrame:
    """Explode an axis into a row for each lag where month + lag is an active training month."""
    month = col(MONTH)
    keys = ITEM_KEY if entity == ITEM else (SHOP,)
    active_months = collect_list(when(_is_training_month(panel.config), month)).over(
        entity_window(entity)
    )
    return (
        panel.axes[entity]
        .filter(is_history_month(panel.config))
        .withColumn("active", active_months)
        .withColumn("later", explode("active"))
        .select(
            MONTH,
            (col("later") - month).alias(LAG),
            *keys,
            CODE_COLUMNS_BY_KEY[entity][0],
        )
        .filter(col(LAG).between(0, max_lag))
    )


def _compute_lag_stats(
    df: DataFrame, values: Mapping[str, Column], counts_rows: bool = False
) -> DataFrame:
    def build_aggregates(x: Column) -> list[Column]:
        weight = col("count")
        return [
            F.sum(when(lit(counts_rows) & x.isNotNull(), weight)).alias("present"),
            F.sum(when(x > 0, weight)).alias("positive"),
            F.min(when(x > 0, x)).alias("low"),
            F.max(x).alias("high"),
            F.sum(weight * x).alias("total"),
            F.sum(weight * x * x).alias("squares"),
        ]

    return _aggregate_per_grain(
        df, {name: build_aggregates(value) for name, value in values.items()}
    )


def _aggregate_per_grain(
    df: DataFrame, aggregates: Mapping[str, list[Column]]
) -> DataFrame:
    grain_structs = [
        struct(lit(name).alias("grain"), *exprs) for name, exprs in aggregates.items()
    ]
    return (
        df.groupBy(LAG)
        .agg(array(*grain_structs).alias("grains"))
        .select(LAG, inline("grains"))
    )
