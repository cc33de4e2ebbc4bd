"""Streaming queries that replay the stored sales in several micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelforge.queries.shared_sql import CLEAN_SALES_CTE, relative_delta_sql
from panelforge.sources.scratch import create_scratch_folder
from panelforge.sources.tables import load_table, locate_table
from panelforge.streaming import intake, totals
from panelforge.streaming.feed import replay


def _run_on_replay(
    spark: SparkSession, data_dir: str, job: Callable, **inputs
) -> DataFrame:
    folder = create_scratch_folder(spark, "stream")
    with replay(spark, locate_table(spark, data_dir, "daily_sales")) as sales_stream:
        return job(sales_stream, folder=folder, **inputs)


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned sales with their item categories to a table, one micro-batch at a time."""
    items_df = load_table(spark, data_dir, "catalog_items")
    return _run_on_replay(spark, data_dir, intake.keep_clean_sales, items=items_df)


CATEGORISED_SALES_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT clean.* EXCLUDE (received_at), item_category_id
FROM clean LEFT JOIN catalog_items USING (item_id)
"""


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly units and targets as sales and late returns arrive."""
    return _run_on_replay(spark, data_dir, totals.keep_monthly_sales)


MONTHLY_TARGETS_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT date_block_num, shop_id, item_id, count(*) AS sales_rows, sum(item_cnt_day) AS net_units,
       least(greatest(sum(item_cnt_day), 0), 20) AS item_cnt_month
FROM clean GROUP BY ALL
"""


def stream_price_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compare each item's latest monthly mean price with its overall mean."""
    return _run_on_replay(spark, data_dir, totals.keep_price_deltas)


LATEST_PRICE_DELTAS_SQL = f"""
WITH {CLEAN_SALES_CTE},
prices AS (
    SELECT item_id, latest_month,
           avg(item_price) FILTER (date_block_num = latest_month) AS latest_price,
           avg(item_price) AS overall_price
    FROM (SELECT *, max(date_block_num) OVER (PARTITION BY item_id) AS latest_month FROM clean)
    GROUP BY item_id, latest_month
)
SELECT *, {relative_delta_sql("latest_price", "overall_price")} AS price_delta FROM prices
"""


def stream_pair_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally track the first and last month with sales for each shop-item pair."""
    return _run_on_replay(spark, data_dir, totals.keep_pair_recency)


PAIR_RECENCY_SQL = f"""
WITH {CLEAN_SALES_CTE},
months AS (
    SELECT shop_id, item_id, if(sum(item_cnt_day) > 0, date_block_num, NULL) AS sold_in
    FROM clean WHERE date_block_num BETWEEN 0 AND 33 GROUP BY shop_id, item_id, date_block_num
)
SELECT shop_id, item_id, count(sold_in)::INT AS sold_months, min(sold_in) AS first_sold_month,
       max(sold_in) AS last_sold_month, coalesce(34 - max(sold_in), -1) AS months_since_last_sale
FROM months GROUP BY ALL
"""


def stream_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, incomplete, outlier and late-arriving rows per arrival date."""
    return _run_on_replay(spark, data_dir, intake.keep_arrival_profile)


ARRIVAL_PROFILE_SQL = """
SELECT arrival_date, count(*) AS row_count, count(*) FILTER (missing) AS missing_rows,
       count(*) FILTER (NOT missing AND (item_price < 0 OR item_price > 2690 OR item_cnt_day > 10))
           AS outlier_rows,
       count(*) FILTER (sale_date < arrival_date) AS late_rows,
       count(*) FILTER (date_trunc('month', sale_date) < date_trunc('month', arrival_date))
           AS past_month_rows
FROM (
    SELECT *, received_at::DATE AS arrival_date,
           coalesce(isnan(item_price) OR isnan(item_cnt_day), true) AS missing
    FROM daily_sales
)
GROUP BY arrival_date
"""
