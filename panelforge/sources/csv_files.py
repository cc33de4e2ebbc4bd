"""Strict CSV reader that resolves columns from each file's own header."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from panelforge.functions.csv_fields import NULL_MARKERS, split_record, unquote
from panelforge.operators.joins import lookup_join
from panelforge.sources.schemas import MissingColumnsError
from panelforge.sources.scratch import materialize

# A record ends at the first line break outside quotes.
MULTILINE_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|")++'


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_cols: Collection[str] = (),
    keep_others: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read the schema's columns from all files, regardless of column order and case in each.

    Headers are validated eagerly, so a missing column raises immediately. A record with malformed
    quoting, the wrong field count, a value that cannot be cast or a null in ``required_cols`` fails
    the job that reads it, with the file and record in the error. Large files are split across tasks
    unless ``multi_line`` is set to allow line breaks inside quotes.
    """
    records_df = _read_records(spark, path, multi_line)
    headers_df = materialize(
        records_df.filter(col("block") == 0)
        .groupBy("file")
        .agg(min_by("record", "place").alias("header"))
        .withColumn("names", transform(split_record(lower("header")), unquote)),
        "headers",
    )
    fields = [*schema, *_get_extra_fields(headers_df, schema)][
        : None if keep_others else len(schema)
    ]
    positions = [
        (array_position("names", field.name.lower()) - 1).cast("int")
        for field in fields
    ]
    raw_cols = [f"text_{i}" for i in range(len(fields))]
    layouts_df = headers_df.withColumns(
        {"width": size("names"), **dict(zip(raw_cols, positions))}
    )

    split_df = (
        lookup_join(
            records_df.select("file", "record"), layouts_df.drop("names"), ["file"]
        )
        .filter(col("record") != col("header"))
        .withColumn("fields", split_record(col("record")))
        .withColumns({raw_col: get("fields", raw_col) for raw_col in raw_cols})
    )
    is_well_formed = array_size("fields").eqNullSafe(col("width"))
    parsed_cols = [
        when(
            is_well_formed,
            _parse_field(col(raw_col), field, field.name in required_cols),
        )
        .otherwise(_raise_record_error("wrong quoting or number of fields"))
        .alias(field.name)
        for raw_col, field in zip(raw_cols, fields)
    ]
    # The inline generator blocks pushdown of callers' filters, which would re-split each record.
    return split_df.select(inline(array(struct(*parsed_cols))))


def _read_records(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    record = col("value")
    if multi_line:
        without_bom = regexp_replace(record, r"\A\ufeff", "")
        record = explode(
            regexp_extract_all(without_bom, lit(MULTILINE_RECORD_PATTERN), 0)
        )
    return (
        spark.read.text(path, wholetext=multi_line)
        .select("_metadata.file_path", "_metadata.file_block_start", record)
        .toDF("file", "block", "record")
        .filter(col("record") != "")
        .withColumn("place", monotonically_increasing_id())
    )


def _get_extra_fields(headers_df: DataFrame, schema: StructType) -> list[StructField]:
    """Validate each distinct header and return string fields for columns not in the schema."""
    declared_cols = [name.lower() for name in schema.names]
    seen_cols = {}
    distinct_headers_df = headers_df.groupBy("header", "names").agg(
        F.min("file").alias("file")
    )
    for header, names, file in distinct_headers_df.orderBy("file").collect():
        if invalid_cols := [
            name for name in declared_cols if (names or []).count(name) != 1
        ]:
            raise MissingColumnsError(
                f"{file} lacks or repeats the column(s) {', '.join(invalid_cols)}; it has {header}"
            )
        seen_cols.update(dict.fromkeys(names))
    return [
        StructField(name, StringType())
        for name in seen_cols
        if name not in declared_cols
    ]


def _parse_field(raw_value: Column, field: StructField, required: bool) -> Column:
    text = unquote(raw_value)
    is_missing = (
        raw_value == "" if field.dataType == StringType() else text.isin(*NULL_MARKERS)
    )
    value = coalesce(
        text.try_cast(field.dataType),
        _raise_record_error(f"an unreadable {field.name}"),
    )
    return when(
        is_missing, _raise_record_error(f"no {field.name}") if required else None
    ).otherwise(value)


def _raise_record_error(reason: str) -> Column:
    return raise_error(concat("file", lit(f" has a record with {reason}: "), "record"))
