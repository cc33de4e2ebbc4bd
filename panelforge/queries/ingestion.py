"""Queries for ingesting raw CSV files and validating the inputs before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators import validation
from panelforge.operators.csv_lines import infer_types
from panelforge.plans.ingest import ingest
from panelforge.queries.shared_sql import CLEAN_SALES_CTE, SCORE_PAIRS_CTE
from panelforge.sources.inputs import InputPaths
from panelforge.sources.scratch import create_scratch_folder
from panelforge.sources.tables import load_table, load_tables


def _csv_records_cte(table: str) -> str:
    field_pattern = '("([^"]|"")*"|[^",]*)'
    return f"""
    split AS (
        SELECT file_name, line_no,
               if(regexp_full_match(line_text, '{field_pattern}(,{field_pattern})*'),
                  [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                   FOR f IN regexp_extract_all(line_text || ',', '{field_pattern},', 1)], NULL) AS fields
        FROM {table} WHERE line_text <> ''
    ),
    headers AS (SELECT file_name, fields AS names FROM split WHERE line_no = 1),
    records AS (SELECT * FROM split LEFT JOIN headers USING (file_name) WHERE line_no > 1)"""


def _load_csv_sql(
    table: str, column_types: dict[str, str], valid_condition: str
) -> str:
    patterns = {
        "INT": "-?[0-9]+",
        "BIGINT": "-?[0-9]+",
        "DOUBLE": r"-?[0-9]+(\.[0-9]+)?",
    }
    text_exprs = [
        f"fields[list_position(names, '{name}')] AS {name}_text"
        for name in column_types
    ]
    cast_exprs = [
        f"""if(regexp_full_match({name}_text, '{patterns.get(sql_type, "(?s).+")}'),
               try_cast({name}_text AS {sql_type}), NULL) AS {name}"""
        for name, sql_type in column_types.items()
    ]
    header_checks = [
        f"len([n FOR n IN names IF n = '{name}']) = 1" for name in column_types
    ]
    return f"""
    WITH {_csv_records_cte(table)},
    typed AS (SELECT *, {", ".join(cast_exprs)} FROM (SELECT *, {", ".join(text_exprs)} FROM records)),
    checked AS (
        SELECT *, CASE WHEN ({" AND ".join(header_checks)}) IS NOT TRUE THEN 'bad_header'
                       WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_shape'
                       WHEN NOT ({valid_condition}) THEN 'bad_value' ELSE 'ok' END AS status
        FROM typed
    )
    SELECT file_name, line_no, status,
           {", ".join(f"if(status = 'ok', {name}, NULL) AS {name}" for name in column_types)}
    FROM checked"""


def ingest_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales CSVs by header name and return each data line's status and, if valid, values."""
    lines = load_table(spark, data_dir, "sales_csv_lines")
    return ingest(lines, "sales", create_scratch_folder(spark, "sales"))


LOADED_SALES_SQL = _load_csv_sql(
    "sales_csv_lines",
    {
        "date_block_num": "INT",
        "shop_id": "BIGINT",
        "item_id": "BIGINT",
        "item_price": "DOUBLE",
        "item_cnt_day": "DOUBLE",
    },
    """date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
       AND (item_price IS NOT NULL OR item_price_text IN ('', 'NA', 'NaN'))
       AND (item_cnt_day IS NOT NULL OR item_cnt_day_text IN ('', 'NA', 'NaN'))""",
)


def ingest_item_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load item catalog CSVs, preserving quotes, commas and non-Latin text in item names."""
    lines = load_table(spark, data_dir, "item_csv_lines")
    return ingest(lines, "items", create_scratch_folder(spark, "items"))


LOADED_ITEMS_SQL = _load_csv_sql(
    "item_csv_lines",
    {"item_id": "BIGINT", "item_name": "VARCHAR", "item_category_id": "BIGINT"},
    "item_id IS NOT NULL AND (item_category_id IS NOT NULL OR item_category_id_text = '')",
)


def _latest_records_sql(source_sql: str, key: str) -> str:
    return f"""FROM ({source_sql}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_name DESC, line_no DESC) = 1"""


def _name_lookup_sql(table: str, key: str, name: str) -> str:
    return _latest_records_sql(
        _load_csv_sql(table, {key: "BIGINT", name: "VARCHAR"}, f"{key} IS NOT NULL"),
        key,
    )


_LOADED_PAIRS_SQL = _load_csv_sql(
    "pair_csv_lines",
    dict.fromkeys(["id", "shop_id", "item_id"], "BIGINT"),
    "id IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL",
)

# CTEs that define the five inputs from their valid CSV records.
LOADED_INPUTS_CTE = f"""
daily_sales AS MATERIALIZED (
    SELECT *, NULL AS received_at FROM ({LOADED_SALES_SQL}) WHERE status = 'ok'
),
score_pairs AS MATERIALIZED ({_latest_records_sql(_LOADED_PAIRS_SQL, "id")}),
shops AS MATERIALIZED ({_name_lookup_sql("shop_csv_lines", "shop_id", "shop_name")}),
catalog_items AS MATERIALIZED ({_latest_records_sql(LOADED_ITEMS_SQL, "item_id")}),
item_categories AS MATERIALIZED (
    {_name_lookup_sql("category_csv_lines", "item_category_id", "item_category_name")}
)"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each sales CSV file to reveal schema drift."""
    return infer_types(load_table(spark, data_dir, "sales_csv_lines"))


INFERRED_TYPES_SQL = rf"""
WITH {_csv_records_cte("sales_csv_lines")},
columns AS (
    SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
    FROM headers
),
texts AS (
    SELECT columns.*, fields[column_no] AS text, text IN ('', 'NA', 'NaN') AS missing
    FROM columns LEFT JOIN (FROM records WHERE len(fields) = len(names)) USING (file_name)
)
SELECT file_name, column_no::INT AS column_no, column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+')
                          AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(missing OR regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(text) AS value_count, count(*) FILTER (missing) AS missing_count
FROM texts GROUP BY file_name, column_no, column_name
"""


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shops, items and categories that would produce null codes, with affected row counts."""
    inputs = InputPaths(data_dir).read(spark)
    return validation.find_unmatched(*validation.count_usage(inputs), inputs)


UNMATCHED_KEYS_SQL = f"""
WITH {CLEAN_SALES_CTE}, {SCORE_PAIRS_CTE},
used AS (
    SELECT u.*, s.shop_id AS known_shop, shop_name, i.item_id AS known_item, i.item_category_id,
           c.item_category_id AS known_category, item_category_name
    FROM (SELECT shop_id, item_id, true AS sale FROM clean
          UNION ALL SELECT shop_id, item_id, false FROM listed) u
    LEFT JOIN shops s ON s.shop_id = u.shop_id
    LEFT JOIN catalog_items i ON i.item_id = u.item_id
    LEFT JOIN item_categories c ON c.item_category_id = i.item_category_id
),
problems AS (
    SELECT if(known_shop IS NULL, 'unknown_shop', 'unnamed_shop') AS problem,
           shop_id AS entity_id, sale
    FROM used WHERE shop_name IS NULL
    UNION ALL
    SELECT if(known_item IS NULL, 'unknown_item', 'item_without_category'), item_id, sale
    FROM used WHERE item_category_id IS NULL
    UNION ALL
    SELECT if(known_category IS NULL, 'unknown_category', 'unnamed_category'),
           item_category_id, sale
    FROM used WHERE item_category_id IS NOT NULL AND item_category_name IS NULL
)
SELECT problem, entity_id, count(*) FILTER (sale) AS sales_rows,
       count(*) FILTER (NOT sale) AS score_rows
FROM problems GROUP BY ALL
"""


def score_pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scoring pair is duplicated and what sales history is available for it."""
    return validation.pair_coverage(
        *load_tables(spark, data_dir, "daily_sales", "score_pairs")
    )


SCORE_PAIR_COVERAGE_SQL = f"""
WITH {CLEAN_SALES_CTE}, {SCORE_PAIRS_CTE}
SELECT id, 34 AS date_block_num, shop_id, item_id,
       count(*) OVER (PARTITION BY shop_id, item_id) AS copies,
       CASE WHEN EXISTS (FROM clean c WHERE c.shop_id = l.shop_id AND c.item_id = l.item_id)
                THEN 'known_pair'
            WHEN item_id NOT IN (SELECT item_id FROM clean) THEN 'new_item'
            WHEN shop_id NOT IN (SELECT shop_id FROM clean) THEN 'new_shop'
            ELSE 'new_pair' END AS coverage,
       shop_id IN (SELECT shop_id FROM clean WHERE date_block_num = 33)
           AND item_id IN (SELECT item_id FROM clean WHERE date_block_num = 33) AS has_last_month
FROM listed l
"""
