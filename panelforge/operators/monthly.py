"""Monthly aggregates of cleaned daily sales. All measures are additive and can be rolled up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from panelforge.columns import (
    ITEM,
    MONTH,
    NET_UNITS,
    PRICE,
    PRICE_SUM,
    REVENUE,
    REVENUE_SUM,
    SALES_ROWS,
    SHOP,
    TURNOVER,
    UNITS,
)
from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.functions.numeric import clip

UNIT_MEASURES = (NET_UNITS,)
PRICE_MEASURES = (SALES_ROWS, PRICE_SUM)
REVENUE_MEASURES = (SALES_ROWS, REVENUE_SUM, TURNOVER)
MONEY_MEASURES = (SALES_ROWS, PRICE_SUM, REVENUE_SUM, TURNOVER)
ALL_MEASURES = (*UNIT_MEASURES, *MONEY_MEASURES)


def compute_monthly_totals(
    clean_sales_df: DataFrame, measures: Sequence[str], by: Sequence[str] = (SHOP, ITEM)
) -> DataFrame:
    """Sum the named measures per month and key. Map-side partial aggregation handles hot keys."""
    aggregations = {
        NET_UNITS: F.sum(UNITS),
        SALES_ROWS: count("*"),
        PRICE_SUM: F.sum(PRICE),
        REVENUE_SUM: F.sum(REVENUE),
        TURNOVER: F.sum(F.abs(REVENUE)),
    }
    return clean_sales_df.groupBy(MONTH, *by).agg(
        *[aggregations[name].alias(name) for name in measures]
    )


def is_history_month(config: Config = DEFAULT_CONFIG) -> Column:
    """Return a predicate that is true for months in the panel's sales history."""
    return col(MONTH).between(0, config.valid_month)


def target_from_net_units(net_units: Column, config: Config = DEFAULT_CONFIG) -> Column:
    """Return the forecast target: monthly net units, 0 if missing, clipped to [0, max_target]."""
    return clip(net_units, 0.0, float(config.max_target))


def compute_monthly_activity(
    clean_sales_df: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the exact size and density of each month's panel without building it."""
    cells_df = compute_monthly_totals(
        clean_sales_df.filter(is_history_month(config)), UNIT_MEASURES
    )
    net_units = col(NET_UNITS)
    monthly_stats_df = cells_df.groupBy(MONTH).agg(
        count_distinct(SHOP).alias("active_shops"),
        count_distinct(ITEM).alias("active_items"),
        count_if(net_units > 0).alias("sold_cells"),
        count_if(net_units > config.max_target).alias("clipped_high"),
        count_if(net_units < 0).alias("clipped_low"),
    )
    grid_cells = col("active_shops") * col("active_items")
    return monthly_stats_df.select(
        MONTH,
        "active_shops",
        "active_items",
        grid_cells.alias("grid_cells"),
        "sold_cells",
        "clipped_high",
        "clipped_low",
        (col("sold_cells") / grid_cells).alias("density"),
    )
