"""Common table expressions (CTEs) and SQL fragments shared by multiple queries."""

from __future__ import annotations

from collections.abc import Iterable

ROW_KEY = "p.date_block_num, p.shop_id, p.item_id, p.score_id"

MERGED_SHOP_ID_EXPR = (
    "CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 ELSE shop_id END"
)

CLEAN_SALES_CTE = f"""
clean AS (
    SELECT date_block_num, {MERGED_SHOP_ID_EXPR} AS shop_id, item_id, item_price, item_cnt_day,
           item_price * item_cnt_day AS revenue, received_at
    FROM daily_sales
    WHERE item_price BETWEEN 0 AND 2690 AND item_cnt_day <= 10
)"""

SCORE_PAIRS_CTE = (
    f"listed AS (SELECT id, {MERGED_SHOP_ID_EXPR} AS shop_id, item_id FROM score_pairs)"
)


def history_panel_sql(sales_table: str) -> str:
    """Return SQL that builds the panel for months 0-33 from a table of cleaned sales."""
    return f"""
    SELECT date_block_num, shop_id, item_id,
           least(greatest(coalesce(net_units, 0), 0), 20) AS item_cnt_month
    FROM (SELECT DISTINCT date_block_num, shop_id FROM {sales_table})
    JOIN (SELECT DISTINCT date_block_num, item_id FROM {sales_table}) USING (date_block_num)
    LEFT JOIN (
        SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS net_units
        FROM {sales_table} GROUP BY ALL
    ) USING (date_block_num, shop_id, item_id)
    WHERE date_block_num BETWEEN 0 AND 33"""


HISTORY_CTE = f"{CLEAN_SALES_CTE}, history AS ({history_panel_sql('clean')})"

PANEL_CTE = f"""{HISTORY_CTE}, {SCORE_PAIRS_CTE},
panel AS (
    SELECT date_block_num, shop_id, item_id, -1::BIGINT AS score_id, item_cnt_month FROM history
    UNION ALL
    SELECT 34, shop_id, item_id, id, 0 FROM listed
)"""

SHOP_CODES_CTE = """
first_words AS (
    SELECT shop_id, string_split(
        CASE shop_name WHEN 'Верхний Луздень ТД "Ольмера"' THEN 'ВерхнийЛуздень ТД "Ольмера"'
        ELSE shop_name END, ' ')[1] AS word
    FROM shops
),
cities AS (SELECT shop_id, if(word = '!Яврень', 'Яврень', word) AS city FROM first_words),
shop_codes AS (
    SELECT shop_id, city,
           if(city IS NULL, NULL, dense_rank() OVER (ORDER BY city) - 1)::INT AS city_code
    FROM cities
)"""

CATEGORY_CODES_CTE = r"""
pieces AS (
    SELECT item_category_id,
           [regexp_replace(piece, '^[\s\v\pZ\x{85}]+|[\s\v\pZ\x{85}]+$', '', 'g')
            FOR piece IN string_split(item_category_name, '-')] AS parts
    FROM item_categories
),
category_codes AS (
    SELECT item_category_id, type_name, subtype_name,
           if(type_name IS NULL, NULL, dense_rank() OVER (ORDER BY type_name) - 1)::INT
               AS type_code,
           if(type_name IS NULL, NULL, dense_rank() OVER (ORDER BY subtype_name) - 1)::INT
               AS subtype_code
    FROM (SELECT *, parts[1] AS type_name, coalesce(parts[2], parts[1]) AS subtype_name FROM pieces)
)"""

ENRICHED_CTE = f"""{PANEL_CTE}, {SHOP_CODES_CTE}, {CATEGORY_CODES_CTE},
enriched AS (
    SELECT panel.*, city_code, item_category_id, type_code, subtype_code
    FROM panel
    LEFT JOIN shop_codes USING (shop_id)
    LEFT JOIN catalog_items USING (item_id)
    LEFT JOIN category_codes USING (item_category_id)
)"""

# Grouping keys for each grain, in the order they appear in the grain's name.
GRAIN_KEYS = {
    "all": (),
    "item": ("item_id",),
    "shop": ("shop_id",),
    "cat": ("item_category_id",),
    "shop_cat": ("shop_id", "item_category_id"),
    "shop_type": ("shop_id", "type_code"),
    "shop_subtype": ("shop_id", "subtype_code"),
    "city": ("city_code",),
    "item_city": ("item_id", "city_code"),
    "type": ("type_code",),
    "subtype": ("subtype_code",),
}


def keys_not_null_sql(keys: Iterable[str]) -> str:
    """Return a SQL predicate that is true when all keys are non-null."""
    return " AND ".join(["true", *[f"{key} IS NOT NULL" for key in keys]])


def _grain_mean_sql(grain: str) -> str:
    partition_keys = ", ".join(["date_block_num", *GRAIN_KEYS[grain]])
    mean_expr = f"avg(item_cnt_month) OVER (PARTITION BY {partition_keys})"
    return (
        f"if({keys_not_null_sql(GRAIN_KEYS[grain])}, {mean_expr}, NULL) AS {grain}_mean"
    )


MEANS_CTE = f"{ENRICHED_CTE}, means AS (SELECT *, {', '.join(map(_grain_mean_sql, GRAIN_KEYS))} FROM enriched)"


def earlier_rows(table: str, lags: Iterable[int]) -> str:
    """Return a FROM clause that left-joins ``table`` to itself once per lag.

    ``p`` is the current row and ``lag_k`` is the same shop-item pair's row k months earlier.
    """
    joins = [
        f"""LEFT JOIN {table} lag_{k} ON lag_{k}.date_block_num = p.date_block_num - {k}
            AND lag_{k}.shop_id = p.shop_id AND lag_{k}.item_id = p.item_id"""
        for k in lags
    ]
    return "\n".join([f"FROM {table} p", *joins])


def relative_delta_sql(value: str, base: str) -> str:
    """Return SQL for a relative difference: null if ``base`` is 0, and 0 if within 1e-9 of zero."""
    ratio = f"({value} - {base}) / nullif({base}, 0)"
    return f"if(abs({ratio}) <= 1e-9, 0, {ratio})"
