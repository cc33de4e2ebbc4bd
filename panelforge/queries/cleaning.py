"""Queries for cleaning raw sales, imputing prices and label-encoding names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelforge.columns import ITEM, MONTH, SHOP
from panelforge.operators import cleaning
from panelforge.operators.dimensions import encode_categories, encode_shops
from panelforge.operators.ordering import label_encode
from panelforge.queries.shared_sql import (
    CATEGORY_CODES_CTE,
    CLEAN_SALES_CTE,
    MERGED_SHOP_ID_EXPR,
    SHOP_CODES_CTE,
)
from panelforge.sources.tables import load_table

# The month, shop and item whose mean price is used to impute negative prices.
DONOR_MONTH, DONOR_SHOP, DONOR_ITEM = 4, 32, 2973

_SALES_WITHOUT_NANS_CTE = """
sales AS (
    SELECT date_block_num, shop_id, item_id, nullif(item_price, 'NaN'::DOUBLE) AS price,
           nullif(item_cnt_day, 'NaN'::DOUBLE) AS item_cnt_day
    FROM daily_sales
)"""


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove price and count outliers from the sales, merge duplicate shop ids and add revenue."""
    return cleaning.clean_daily_sales(load_table(spark, data_dir, "daily_sales"))


CLEAN_SALES_SQL = f"WITH {CLEAN_SALES_CTE} SELECT * EXCLUDE (received_at) FROM clean"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and units removed by each cleaning rule per month."""
    return cleaning.audit_cleaning(load_table(spark, data_dir, "daily_sales"))


CLEANING_AUDIT_SQL = f"""
WITH {_SALES_WITHOUT_NANS_CTE}
SELECT date_block_num,
       CASE WHEN price IS NULL THEN 'missing_price' WHEN price < 0 THEN 'negative_price'
            WHEN price > 2690 THEN 'high_price' WHEN item_cnt_day IS NULL THEN 'missing_count'
            WHEN item_cnt_day > 10 THEN 'high_count' ELSE 'kept' END AS outcome,
       count(*) AS row_count, sum(coalesce(item_cnt_day, 0)) AS units,
       count(*) FILTER (shop_id IN (0, 1, 10)) AS old_shop_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY date_block_num) AS row_share
FROM sales GROUP BY date_block_num, outcome
"""


def shop_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each merged shop's sales rows under its old and new id, and the items sold in both."""
    return cleaning.audit_shop_merge(load_table(spark, data_dir, "daily_sales"))


SHOP_MERGE_AUDIT_SQL = f"""
SELECT merged AS shop_id, date_block_num, count(*) FILTER (renamed) AS old_id_rows,
       count(*) FILTER (NOT renamed) AS new_id_rows, count(DISTINCT item_id) AS active_items,
       count(DISTINCT (item_id, renamed)) - count(DISTINCT item_id) AS shared_items
FROM (SELECT *, {MERGED_SHOP_ID_EXPR} AS merged, shop_id IN (0, 1, 10) AS renamed FROM daily_sales)
WHERE merged IN (11, 57, 58) AND item_price BETWEEN 0 AND 2690 AND item_cnt_day <= 10
GROUP BY merged, date_block_num
"""


def impute_negative_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute negative prices in the raw sales with the mean price of a fixed donor cell."""
    is_donor = expr(
        f"{MONTH} = {DONOR_MONTH} AND {SHOP} = {DONOR_SHOP} AND {ITEM} = {DONOR_ITEM}"
    )
    return cleaning.impute_from_donors(
        load_table(spark, data_dir, "daily_sales"), is_donor
    )


IMPUTED_FROM_DONORS_SQL = f"""
WITH {_SALES_WITHOUT_NANS_CTE},
donors AS (FROM sales WHERE date_block_num = 4 AND shop_id = 32 AND item_id = 2973 AND price > 0)
SELECT date_block_num, shop_id, item_id,
       if(price < 0, (SELECT avg(price) FROM donors), price) AS item_price,
       item_cnt_day, (price < 0) IS TRUE AS imputed
FROM sales
"""


def impute_prices_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each negative price with the mean positive price of the same month, shop and item."""
    return cleaning.impute_by_cell(load_table(spark, data_dir, "daily_sales"))


IMPUTED_BY_CELL_SQL = f"""
WITH {_SALES_WITHOUT_NANS_CTE}
SELECT date_block_num, shop_id, item_id, if(price < 0, donor_price, price) AS item_price,
       item_cnt_day, if(price < 0, if(donor_price IS NULL, 'none', 'cell'), 'given') AS price_source
FROM (
    SELECT *, avg(price) FILTER (price > 0) OVER (PARTITION BY date_block_num, shop_id, item_id)
              AS donor_price
    FROM sales
)
"""


def trim_at_price_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers from the sales, using the 95th percentile of prices as the price cutoff."""
    return cleaning.trim_at_percentile(load_table(spark, data_dir, "daily_sales"))


TRIMMED_SALES_SQL = """
SELECT date_block_num, shop_id, item_id, item_price, item_cnt_day,
       (SELECT quantile_cont(item_price, 0.95) FROM daily_sales WHERE isfinite(item_price))
           AS price_cutoff
FROM daily_sales
WHERE item_price >= 0 AND item_cnt_day <= 10 AND item_price <= (
    SELECT round(quantile_cont(item_price, 0.95), 8) FROM daily_sales WHERE isfinite(item_price)
)
"""


def shop_city_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each shop's city from its name and label-encode it."""
    return encode_shops(load_table(spark, data_dir, "shops"))


SHOP_CITY_CODES_SQL = f"WITH {SHOP_CODES_CTE} SELECT * FROM shop_codes"


def category_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each category's type and subtype from its name and label-encode them."""
    return encode_categories(load_table(spark, data_dir, "item_categories"))


CATEGORY_TYPE_CODES_SQL = f"WITH {CATEGORY_CODES_CTE} SELECT * FROM category_codes"


def encode_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode item names, preserving their sort order."""
    items = load_table(spark, data_dir, "catalog_items")
    return label_encode(items, "item_name", "name_code").select(ITEM, "name_code")


ITEM_NAME_CODES_SQL = """
SELECT item_id, if(item_name IS NULL, NULL, dense_rank() OVER (ORDER BY item_name) - 1) AS name_code
FROM catalog_items
"""
