"""Label encoding of shop and item attributes parsed from shop and category names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, dense_rank, isnotnull, when

from panelforge import limits
from panelforge.columns import CATEGORY, CITY, ITEM, SHOP, SUBTYPE, TYPE
from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.functions.text import category_subtype, category_type, shop_city
from panelforge.operators.joins import lookup_join
from panelforge.operators.ordering import label_encode


def encode_shops(shops: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Extract and label-encode each shop's city. Retired shop IDs are included in the encoding."""
    cities = shops.select(SHOP, shop_city(col("shop_name"), config).alias("city"))
    return _label_encode_columns(cities, {"city": CITY})


def encode_categories(categories: DataFrame) -> DataFrame:
    """Extract and label-encode category types and subtypes. Subtype codes are shared across types."""
    name = col("item_category_name")
    parsed_df = categories.select(
        CATEGORY,
        category_type(name).alias("type_name"),
        category_subtype(name).alias("subtype_name"),
    )
    return _label_encode_columns(
        parsed_df, {"type_name": TYPE, "subtype_name": SUBTYPE}
    )


def _label_encode_columns(
    df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Label-encode several columns, using a single-partition dense rank if the row count is small."""
    if df.count() <= limits.SMALL_TABLE_ROWS.of(df.sparkSession):
        df = df.coalesce(1)
        for input_col, output_col in column_mapping.items():
            rank = dense_rank().over(Window.orderBy(asc_nulls_last(input_col)))
            df = df.withColumn(output_col, when(isnotnull(input_col), rank - 1))
        return df
    for input_col, output_col in column_mapping.items():
        df = label_encode(df, input_col, output_col).withColumn(
            output_col, col(output_col).cast("int")
        )
    return df


def join_dimension_codes(
    cells: DataFrame,
    shops: DataFrame | None = None,
    items: DataFrame | None = None,
    categories: DataFrame | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Left-join the codes from the given dimension tables. Unmatched keys get null codes.

    Shops and categories have few keys with many cells each, so they use a broadcast or salted join.
    Items need no skew handling: ``cells`` is already aggregated, so a best seller is not a hot key.
    """
    if shops is not None:
        cells = lookup_join(
            cells, encode_shops(shops, config).select(SHOP, CITY), [SHOP]
        )
    if items is not None:
        cells = cells.join(items.select(ITEM, CATEGORY), ITEM, "left")
    if categories is not None:
        category_codes = encode_categories(categories).select(CATEGORY, TYPE, SUBTYPE)
        cells = lookup_join(cells, category_codes, [CATEGORY])
    return cells
