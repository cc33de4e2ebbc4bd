"""Queries for group means and monthly lag features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.columns import CODE_COLUMNS
from panelforge.operators.means import add_mean_lags, list_group_means
from panelforge.operators.target import add_target_with_lags
from panelforge.plans.bucketed_panel import store_panel, compute_lags_from_table
from panelforge.queries.loading import load_axes, load_panel
from panelforge.queries.shared_sql import (
    ENRICHED_CTE,
    GRAIN_KEYS,
    MEANS_CTE,
    PANEL_CTE,
    ROW_KEY,
    earlier_rows,
    keys_not_null_sql,
)
from panelforge.sources.scratch import create_scratch_folder
from panelforge.sources.tables import load_tables

_LAGS = (1, 2, 3, 6, 12)


def _lagged_means_sql(**lags: tuple[int, ...]) -> str:
    columns = [
        f"lag_{k}.{grain}_mean AS {f'date_{grain}'.removesuffix('_all')}_avg_item_cnt_lag_{k}"
        for grain in lags
        for k in lags[grain]
    ]
    from_clause = earlier_rows(
        "means", sorted({k for grain in lags for k in lags[grain]})
    )
    return f"WITH {MEANS_CTE} SELECT {ROW_KEY}, {', '.join(columns)} {from_clause}"


def item_mean_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with each item's mean across shops, lagged by 1, 2, 3, 6 and 12 months."""
    return add_mean_lags(load_axes(spark, data_dir), ["item"]).rows()


ITEM_MEAN_LAGS_SQL = _lagged_means_sql(item=_LAGS)


def shop_mean_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with the previous month's global mean and five lags of the shop mean."""
    return add_mean_lags(load_axes(spark, data_dir), ["all", "shop"]).rows()


SHOP_MEAN_LAGS_SQL = _lagged_means_sql(all=(1,), shop=_LAGS)


def category_mean_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with the previous month's category, type and subtype means."""
    panel = load_axes(spark, data_dir, "items", "categories")
    return add_mean_lags(panel, ["cat", "type", "subtype"]).rows().drop(*CODE_COLUMNS)


CATEGORY_MEAN_LAGS_SQL = _lagged_means_sql(cat=(1,), type=(1,), subtype=(1,))


def shop_category_mean_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with the previous month's category, type and subtype means per shop."""
    panel = load_panel(spark, data_dir, "score_pairs", "items", "categories")
    return (
        add_mean_lags(panel, ["shop_cat", "shop_type", "shop_subtype"])
        .rows()
        .drop(*CODE_COLUMNS)
    )


SHOP_CATEGORY_MEAN_LAGS_SQL = _lagged_means_sql(
    shop_cat=(1,), shop_type=(1,), shop_subtype=(1,)
)


def city_mean_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with the previous month's city and item-city means."""
    panel = load_panel(spark, data_dir, "score_pairs", "shops")
    return add_mean_lags(panel, ["city", "item_city"]).rows().drop(*CODE_COLUMNS)


CITY_MEAN_LAGS_SQL = _lagged_means_sql(city=(1,), item_city=(1,))


def target_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with each shop-item pair's target and its 1, 2, 3, 6 and 12-month lags."""
    return add_target_with_lags(load_panel(spark, data_dir, "score_pairs")).rows()


TARGET_LAGS_SQL = f"""
WITH {PANEL_CTE}
SELECT p.*, {", ".join(f"lag_{k}.item_cnt_month AS item_cnt_month_lag_{k}" for k in _LAGS)}
{earlier_rows("panel", _LAGS)}
"""


def bucketed_panel_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the panel by item, then compute target and item mean lags without shuffling it."""
    sales, score_pairs = load_tables(spark, data_dir, "daily_sales", "score_pairs")
    return compute_lags_from_table(
        store_panel(sales, create_scratch_folder(spark, "panel")), score_pairs
    )


TARGET_AND_ITEM_LAGS_SQL = f"""
FROM ({TARGET_LAGS_SQL})
JOIN ({ITEM_MEAN_LAGS_SQL}) USING (date_block_num, shop_id, item_id, score_id)
"""


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean sales at all eleven grains as a single lookup table."""
    return list_group_means(load_panel(spark, data_dir, "shops", "items", "categories"))


GROUP_MEANS_SQL = f"WITH {ENRICHED_CTE} " + " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, date_block_num,
           concat_ws(':', {", ".join(keys) or "''"}) AS group_key,
           count(*) AS cell_count, avg(item_cnt_month) AS mean_target
    FROM enriched WHERE date_block_num < 34 AND {keys_not_null_sql(keys)} GROUP BY ALL"""
    for grain, keys in GRAIN_KEYS.items()
)
