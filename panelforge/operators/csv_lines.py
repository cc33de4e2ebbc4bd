"""Parse typed rows from raw CSV files loaded as a table of numbered lines.

Line 1 of each file is its header, and column order may differ between files.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    every,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from panelforge.functions.csv_fields import (
    DECIMAL_PATTERN,
    NULL_MARKERS,
    split_record,
    to_decimal,
    to_integer,
    unquote,
)
from panelforge.operators.joins import lookup_join
from panelforge.operators.ordering import add_row_numbers
from panelforge.sources.scratch import materialize

FILE = "file_name"
LINE_NO = "line_no"
LINE_TEXT = "line_text"
STATUS = "status"
STATUS_OK = "ok"


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of ``spark.read.text``, for files of any size."""
    with_position = text_df.select(
        col("_metadata.file_path").alias(FILE),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias(LINE_TEXT),
    )
    numbered = add_row_numbers(
        materialize(with_position, "lines"), LINE_NO, ["block", "place"], by=[FILE]
    )
    return numbered.select(FILE, (col(LINE_NO) + 1).alias(LINE_NO), LINE_TEXT)


def parse_lines(
    lines: DataFrame, schema: StructType, required: Collection[str]
) -> DataFrame:
    """Parse non-empty data lines, matching schema fields by header name, and add a ``status``.

    The status is ``bad_header`` if the file's header does not contain each column exactly once,
    ``bad_shape`` for invalid quoting or a wrong field count, ``bad_value`` for a field that cannot
    be parsed or is ``required`` but missing, and otherwise ``ok``. Only ``ok`` lines have values.
    """
    header_names = col("names")
    appears_once = [
        size(header_names) - size(array_remove(header_names, name)) == 1
        for name in schema.names
    ]
    layouts = _extract_headers(lines).select(
        FILE,
        when(reduce(and_, appears_once), size(header_names)).alias("width"),
        *[
            (array_position(header_names, name) - 1).cast("int").alias(name)
            for name in schema.names
        ],
    )
    raw_fields = (
        lookup_join(_filter_data_lines(lines), layouts, [FILE])
        .withColumn("fields", split_record(col(LINE_TEXT)))
        .withColumns({name: get("fields", name) for name in schema.names})
        .withColumns({name: unquote(col(name)) for name in schema.names})
    )

    values, error_conditions = {}, []
    for field in schema:
        values[f"{field.name}_value"], is_missing = _parse_field(field)
        is_null = isnull(f"{field.name}_value")
        error_conditions.append(
            is_null if field.name in required else is_null & ~is_missing
        )
    status = (
        when(isnull("width"), "bad_header")
        .when(~array_size("fields").eqNullSafe(col("width")), "bad_shape")
        .when(reduce(or_, error_conditions), "bad_value")
        .otherwise(STATUS_OK)
    )
    is_valid = col(STATUS) == STATUS_OK
    typed_columns = [
        when(is_valid, col(f"{name}_value")).alias(name) for name in schema.names
    ]
    parsed = raw_fields.withColumns(values).withColumn(STATUS, status)
    return parsed.select(FILE, LINE_NO, LINE_TEXT, STATUS, *typed_columns)


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each file.

    Malformed lines are ignored. As in pandas, a missing value promotes an integer column to double.
    Fields are aggregated per file before the join with the headers, so no lines are shuffled.
    """
    text = col("text")
    is_missing = text.isin(*NULL_MARKERS)
    column_key = [FILE, "width", "position"]
    # A non-outer explode would make Spark infer a filter that splits every line a second time.
    column_stats = (
        _filter_data_lines(lines)
        .select(FILE, split_record(col(LINE_TEXT)).alias("fields"))
        .select(FILE, size("fields"), posexplode_outer("fields"))
        .toDF(*column_key, "text")
        .withColumn("text", unquote(text))
        .groupBy(*column_key)
        .agg(
            count("*").alias("value_count"),
            count_if(is_missing).alias("missing_count"),
            every(to_integer(text, "long").isNotNull()).alias("integers"),
            every(is_missing | text.rlike(DECIMAL_PATTERN)).alias("decimals"),
        )
    )
    headers = _extract_headers(lines).select(
        FILE, size("names"), posexplode_outer("names")
    )
    inferred_type = (
        when(col("integers"), "bigint")
        .when(col("decimals"), "double")
        .otherwise("string")
    )
    return (
        headers.toDF(*column_key, "column_name")
        .dropna(subset="position")
        .join(column_stats, column_key, "left")
        .select(
            FILE,
            (col("position") + 1).alias("column_no"),
            "column_name",
            inferred_type.alias("inferred_type"),
            *[
                coalesce(name, lit(0)).alias(name)
                for name in ("value_count", "missing_count")
            ],
        )
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    header_names = transform(split_record(col(LINE_TEXT)), unquote)
    return lines.where(col(LINE_NO) == 1).select(FILE, header_names.alias("names"))


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.where((col(LINE_NO) > 1) & (col(LINE_TEXT) != ""))


def _parse_field(field: StructField) -> tuple[Column, Column]:
    """Return the field's parsed value and whether its raw text denotes a missing value."""
    text = col(field.name)
    if isinstance(field.dataType, IntegralType):
        return to_integer(text, field.dataType), text == ""
    if isinstance(field.dataType, DoubleType):
        return to_decimal(text), text.isin(*NULL_MARKERS)
    if isinstance(field.dataType, StringType):
        return when(text != "", text), text == ""
    raise TypeError(f"Cannot load {field.name} as {field.dataType.simpleString()}")
