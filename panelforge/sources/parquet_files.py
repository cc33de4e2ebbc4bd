"""Validate that every file of a Parquet table has the required columns.

Spark infers a table's schema from one file and reads columns absent from other files as nulls,
which are indistinguishable from missing values. This module has the reader fill in a sentinel
value instead and filters for it on the executors. Row group statistics exclude the sentinel, so
usually only the footers are read.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, when
from pyspark.sql.types import StructType

from panelforge.sources.schemas import MissingColumnsError

# Sentinel SQL literal for each data type, chosen to be outside the range of real data.
MISSING_COLUMN_SENTINELS = {
    "tinyint": "-127Y",
    "smallint": "-32123S",
    "int": "-2123456789",
    "bigint": "-9123456789012345678L",
    "float": "-1.2345E38F",
    "double": "-1.23456789E300D",
    "string": "'\U0010ffff\U0010fffe'",
    "date": "DATE '9876-05-04'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9876-05-04 03:02:01'",
}


def check_columns(df: DataFrame, path: str, required_schema: StructType) -> None:
    """Raise if a non-empty file of ``df``, read from ``path``, lacks a required column."""
    if len(df._jdf.inputFiles()) > 1:
        for file, columns in _find_suspect_files(df, path, required_schema).collect():
            _require_columns(
                df.sparkSession.read.parquet(unquote(file)), unquote(file), columns
            )
    _require_columns(df, path, required_schema.names)


def _find_suspect_files(
    df: DataFrame, path: str, required_schema: StructType
) -> DataFrame:
    """Find files and columns whose first row holds the sentinel (null for types without one)."""
    stored_types = {field.name.lower(): field.dataType for field in df.schema}
    schema, is_sentinel = StructType(), {}
    for field in required_schema:
        data_type = stored_types.get(field.name.lower(), field.dataType)
        column = col(f"`{field.name}`")
        sentinel = MISSING_COLUMN_SENTINELS.get(data_type.simpleString())
        schema.add(
            field.name,
            data_type,
            metadata={"EXISTS_DEFAULT": sentinel} if sentinel else None,
        )
        is_sentinel[field.name] = (
            column == expr(sentinel) if sentinel else column.isNull()
        )
    filled_df = df.sparkSession.read.schema(schema).parquet(path)
    suspect_df = filled_df.filter(reduce(or_, is_sentinel.values())).filter(
        "_metadata.row_index = 0"
    )
    suspect_cols = array(
        *[when(condition, name) for name, condition in is_sentinel.items()]
    )
    return suspect_df.select("_metadata.file_path", array_compact(suspect_cols))


def _require_columns(df: DataFrame, path: str, columns: list[str]) -> None:
    existing_cols = {name.lower() for name in df.columns}
    if missing_cols := [name for name in columns if name.lower() not in existing_cols]:
        raise MissingColumnsError(
            f"{path} lacks the column(s) {', '.join(missing_cols)}; it has {', '.join(df.columns)}"
        )
