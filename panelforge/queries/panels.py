"""Queries for monthly aggregates, panel construction and incremental panel updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelforge.columns import (
    CELL_KEY,
    CODE_COLUMNS,
    NET_UNITS,
    RECEIVED_AT,
    ROW_KEY,
    SALES_ROWS,
    TARGET,
)
from panelforge.operators.cleaning import clean_daily_sales
from panelforge.operators.customers import build_customer_months
from panelforge.operators.monthly import (
    compute_monthly_activity,
    compute_monthly_totals,
)
from panelforge.operators.positions import add_row_positions
from panelforge.operators.target import add_target
from panelforge.plans.deliveries import merge_delivery, store_panel
from panelforge.queries.loading import load_panel
from panelforge.queries.shared_sql import (
    CLEAN_SALES_CTE,
    ENRICHED_CTE,
    HISTORY_CTE,
    PANEL_CTE,
    history_panel_sql,
)
from panelforge.sources import schemas
from panelforge.sources.scratch import create_scratch_folder
from panelforge.sources.tables import load_table

# Sales received at or after this timestamp form the incremental batch for ``merge_late_sales``.
DELIVERY_START = "2023-10-01 00:00:00"


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned sales into net units and row counts per month, shop and item."""
    sales = clean_daily_sales(load_table(spark, data_dir, "daily_sales"))
    return compute_monthly_totals(sales, [NET_UNITS, SALES_ROWS])


MONTHLY_SALES_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS net_units, count(*) AS sales_rows
FROM clean GROUP BY ALL
"""


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's panel size and its counts of cells with sales or a clipped target."""
    return compute_monthly_activity(
        clean_daily_sales(load_table(spark, data_dir, "daily_sales"))
    )


MONTHLY_ACTIVITY_SQL = f"""
SELECT date_block_num, count(DISTINCT shop_id) AS active_shops,
       count(DISTINCT item_id) AS active_items, active_shops * active_items AS grid_cells,
       count(*) FILTER (net_units > 0) AS sold_cells,
       count(*) FILTER (net_units > 20) AS clipped_high,
       count(*) FILTER (net_units < 0) AS clipped_low, sold_cells / grid_cells AS density
FROM ({MONTHLY_SALES_SQL}) WHERE date_block_num BETWEEN 0 AND 33 GROUP BY date_block_num
"""


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross join of each month's active shops and items, with the clipped target."""
    return add_target(load_panel(spark, data_dir)).rows().select(*CELL_KEY, TARGET)


MONTHLY_PANEL_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"


def enriched_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with the scoring month and the city, category, type and subtype codes."""
    panel = load_panel(spark, data_dir, "score_pairs", "shops", "items", "categories")
    return add_target(panel).rows().select(*ROW_KEY, TARGET, *CODE_COLUMNS)


ENRICHED_PANEL_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"


def ordered_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with row positions: historical rows by key, then scoring rows by ID."""
    return add_row_positions(
        add_target(load_panel(spark, data_dir, "score_pairs"))
    ).rows()


ORDERED_PANEL_SQL = f"""
WITH {PANEL_CTE}
SELECT *, row_number() OVER (ORDER BY date_block_num, score_id, shop_id, item_id) - 1
          AS row_position
FROM panel
"""


def merge_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel of sales received before ``DELIVERY_START``, then merge in later sales."""
    sales = load_table(spark, data_dir, "daily_sales", schemas.DATED_SALES)
    is_late = col(RECEIVED_AT) >= lit(DELIVERY_START).cast("timestamp_ntz")
    path = create_scratch_folder(spark, "panel")
    store_panel(sales.filter(~is_late), path)
    return merge_delivery(sales.filter(is_late), DELIVERY_START, path)


MERGED_PANEL_SQL = f"""
WITH {HISTORY_CTE},
early AS (FROM clean WHERE received_at < TIMESTAMP '{DELIVERY_START}'),
stored AS ({history_panel_sql("early")})
SELECT history.*,
       CASE WHEN stored.item_cnt_month IS NULL THEN 'inserted'
            WHEN stored.item_cnt_month <> history.item_cnt_month THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM history LEFT JOIN stored USING (date_block_num, shop_id, item_id)
"""


def customer_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, their lags and recency per customer and month, for repurchase models."""
    return build_customer_months(
        load_table(spark, data_dir, "orders"), "o_custkey", "o_orderdate"
    )


_ORDER_LAG_COLUMNS_SQL = ", ".join(
    f"max(order_count) OVER (w RANGE BETWEEN {k} PRECEDING AND {k} PRECEDING)"
    f" AS order_count_lag_{k}"
    for k in (1, 2, 3, 6, 12)
)
CUSTOMER_MONTH_FEATURES_SQL = f"""
WITH counts AS (
    SELECT o_custkey, (12 * year(o_orderdate) + month(o_orderdate) - 1)::INT AS month_index,
           count(*) AS orders
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT o_custkey, month_index, first_month, coalesce(orders, 0) AS order_count
    FROM (SELECT o_custkey, min(month_index) AS first_month FROM counts GROUP BY ALL)
    JOIN (SELECT DISTINCT month_index FROM counts) ON month_index >= first_month
    LEFT JOIN counts USING (o_custkey, month_index)
)
SELECT o_custkey, month_index, order_count, {_ORDER_LAG_COLUMNS_SQL},
       coalesce(month_index - max(month_index) FILTER (order_count > 0)
                OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)
           AS months_since_last_order,
       month_index - first_month AS months_since_first_order
FROM grid WINDOW w AS (PARTITION BY o_custkey ORDER BY month_index)
"""
