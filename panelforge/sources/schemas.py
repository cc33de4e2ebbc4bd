"""Input table schemas. Files may use a different column order and contain extra columns."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def make_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SALES = make_schema(
    date_block_num=INT,
    shop_id=LONG,
    item_id=LONG,
    item_price=DOUBLE,
    item_cnt_day=DOUBLE,
)
SALES_DATES = make_schema(sale_date=DateType(), received_at=TimestampNTZType())
DATED_SALES = StructType([*SALES, *SALES_DATES])

SCORE_PAIRS = make_schema(id=LONG, shop_id=LONG, item_id=LONG)
SHOPS = make_schema(shop_id=LONG, shop_name=STRING)
ITEMS = make_schema(item_id=LONG, item_name=STRING, item_category_id=LONG)
CATEGORIES = make_schema(item_category_id=LONG, item_category_name=STRING)

CSV_LINES = make_schema(file_name=STRING, line_no=LONG, line_text=STRING)
ORDERS = make_schema(o_custkey=LONG, o_orderdate=TimestampNTZType())
MODEL_NODES = make_schema(
    tree_no=LONG,
    node_no=LONG,
    feature=STRING,
    threshold=DOUBLE,
    leaf_value=DOUBLE,
    train_rows=LONG,
    drawn_features=ArrayType(STRING),
    base_value=DOUBLE,
    in_best=BooleanType(),
)

# Maps each table name in a data folder to its schema.
SCHEMAS_BY_TABLE = {
    "daily_sales": SALES,
    "score_pairs": SCORE_PAIRS,
    "shops": SHOPS,
    "catalog_items": ITEMS,
    "item_categories": CATEGORIES,
    "sales_csv_lines": CSV_LINES,
    "item_csv_lines": CSV_LINES,
    "pair_csv_lines": CSV_LINES,
    "shop_csv_lines": CSV_LINES,
    "category_csv_lines": CSV_LINES,
    "orders": ORDERS,
    "model_nodes": MODEL_NODES,
}


def get_key_columns(schema: StructType) -> list[str]:
    """Return an input schema's key columns, which must be non-null."""
    if schema in (SHOPS, ITEMS, CATEGORIES):
        return schema.names[:1]
    return schema.names[:3] if schema in (SALES, DATED_SALES, SCORE_PAIRS) else []
