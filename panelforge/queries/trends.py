"""Price and revenue trend queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators.cleaning import clean_daily_sales
from panelforge.operators.monthly import MONEY_MEASURES
from panelforge.operators.trends import (
    PRICE_TREND,
    REVENUE_TREND,
    add_past_trend,
    add_trend,
    compute_monthly_deltas,
)
from panelforge.queries.loading import load_axes
from panelforge.queries.shared_sql import (
    CLEAN_SALES_CTE,
    PANEL_CTE,
    ROW_KEY,
    relative_delta_sql,
    earlier_rows,
)
from panelforge.sources.tables import load_table


def _monthly_deltas_sql(key_col: str, value_col: str, avg_col: str, name: str) -> str:
    return f"""
    WITH {CLEAN_SALES_CTE}
    SELECT date_block_num, {key_col}, date_{avg_col}, {avg_col},
           {relative_delta_sql(f"date_{avg_col}", avg_col)} AS {name}
    FROM (SELECT date_block_num, {key_col}, avg({value_col}) AS date_{avg_col} FROM clean GROUP BY ALL)
    JOIN (SELECT {key_col}, avg({value_col}) AS {avg_col} FROM clean GROUP BY ALL) USING ({key_col})"""


def _trend(deltas_sql: str, key_col: str, delta_col: str, name: str) -> str:
    when_clauses = " ".join(
        f"WHEN lag_{k}.{delta_col} IS NULL THEN 0 WHEN lag_{k}.{delta_col} <> 0 THEN lag_{k}.{delta_col}"
        for k in range(1, 7)
    )
    return f"""
    WITH {PANEL_CTE}, dated AS (FROM panel LEFT JOIN ({deltas_sql}) USING (date_block_num, {key_col}))
    SELECT {ROW_KEY}, CASE {when_clauses} ELSE 0 END AS {name} {earlier_rows("dated", range(1, 7))}"""


def _past_trend_sql(key_col: str, value_col: str) -> str:
    return f"""
    SELECT p.date_block_num, {key_col},
           if(p.date_block_num - max(c.date_block_num) <= 6,
              {relative_delta_sql("arg_max(total / n, c.date_block_num)", "(sum(total) / sum(n))")}, 0) AS trend
    FROM (SELECT DISTINCT date_block_num, {key_col} FROM panel) p
    JOIN (
        SELECT date_block_num::BIGINT AS date_block_num, {key_col}, sum({value_col}) AS total,
               count(*) AS n
        FROM clean GROUP BY ALL
    ) c USING ({key_col})
    WHERE c.date_block_num < p.date_block_num GROUP BY p.date_block_num, {key_col}"""


def item_price_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's monthly mean price with its all-time mean."""
    return compute_monthly_deltas(
        clean_daily_sales(load_table(spark, data_dir, "daily_sales")), PRICE_TREND
    )


ITEM_PRICE_DELTAS_SQL = _monthly_deltas_sql(
    "item_id", "item_price", "item_avg_item_price", "price_delta"
)


def shop_revenue_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's monthly mean revenue per sales row with its all-time mean."""
    return compute_monthly_deltas(
        clean_daily_sales(load_table(spark, data_dir, "daily_sales")), REVENUE_TREND
    )


SHOP_REVENUE_DELTAS_SQL = _monthly_deltas_sql(
    "shop_id", "revenue", "shop_avg_revenue", "revenue_delta"
)


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panel rows with the item's latest lagged price deviation from its all-time mean."""
    panel = load_axes(spark, data_dir, measures=PRICE_TREND.measures)
    return add_trend(panel, PRICE_TREND).rows()


PRICE_TREND_SQL = _trend(
    ITEM_PRICE_DELTAS_SQL, "item_id", "price_delta", "delta_price_lag"
)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panel rows with the shop's latest lagged revenue deviation from its all-time mean."""
    panel = load_axes(spark, data_dir, measures=REVENUE_TREND.measures)
    return add_trend(panel, REVENUE_TREND).rows()


REVENUE_TREND_SQL = _trend(
    SHOP_REVENUE_DELTAS_SQL, "shop_id", "revenue_delta", "delta_revenue_lag"
)


def past_only_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panel rows with price and revenue trends from prior months only (no leakage)."""
    panel = load_axes(spark, data_dir, measures=MONEY_MEASURES)
    return add_past_trend(add_past_trend(panel, PRICE_TREND), REVENUE_TREND).rows()


PAST_ONLY_TRENDS_SQL = f"""
WITH {PANEL_CTE}
SELECT {ROW_KEY}, coalesce(price.trend, 0) AS past_price_trend,
       coalesce(revenue.trend, 0) AS past_revenue_trend
FROM panel p
LEFT JOIN ({_past_trend_sql("item_id", "item_price")}) price USING (date_block_num, item_id)
LEFT JOIN ({_past_trend_sql("shop_id", "revenue")}) revenue USING (date_block_num, shop_id)
"""
