"""Read and write Parquet and CSV tables, resolving columns by name against a declared schema."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from panelforge.functions.csv_fields import NULL_MARKERS
from panelforge.session import run_in_parallel
from panelforge.sources import files, schemas
from panelforge.sources.csv_files import read_csv
from panelforge.sources.parquet_files import check_columns

# RFC 4180 escapes a quote by doubling it, whereas Spark defaults to a backslash.
CSV_OPTIONS = {"header": True, "escape": '"'}

TABLE_SUFFIXES = (".parquet", ".csv", ".csv.gz", "")
CSV_PATH_PATTERN = re.compile(r"\.csv(\.\w+)?/?$", re.IGNORECASE)


def locate_table(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the named table in a data folder, in any supported format."""
    for suffix in TABLE_SUFFIXES:
        path = files.join(folder, name + suffix)
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{folder} holds no table named {name}")


def load_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table by name from a data folder, defaulting to its declared schema."""
    return read_table(
        spark,
        locate_table(spark, folder, name),
        schema or schemas.SCHEMAS_BY_TABLE[name],
    )


def load_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables by name from a data folder in parallel."""
    return run_in_parallel(spark, lambda name: load_table(spark, folder, name), names)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    keep_others: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read Parquet, or CSV with a header row, from a file or folder.

    Columns are resolved by name, regardless of order or case, and cast to the declared types. A
    missing column raises an error that names the file. Extra columns are dropped unless
    ``keep_others`` is set. CSV is parsed strictly by ``read_csv``. Without a schema, all columns
    are kept and CSV types are inferred, which requires an extra pass over the files.
    """
    path = str(path)
    if _is_csv(spark, path):
        if schema is not None:
            return read_csv(
                spark,
                path,
                schema,
                schemas.get_key_columns(schema),
                keep_others,
                multi_line,
            )
        return spark.read.csv(
            path,
            inferSchema=True,
            multiLine=multi_line,
            enforceSchema=False,
            **CSV_OPTIONS,
        )
    df = spark.read.parquet(path)
    if schema is None:
        return df

    check_columns(df, path, schema)
    stored_fields = {field.name.lower(): field for field in df.schema}
    declared_cols = [
        _cast_to_declared_type(stored_fields.pop(field.name.lower()), field)
        for field in schema
    ]
    extra_cols = (
        [_quoted_column(field) for field in stored_fields.values()]
        if keep_others
        else []
    )
    return df.select(*declared_cols, *extra_cols)


def _is_csv(spark: SparkSession, path: str) -> bool:
    if path.endswith(".parquet"):
        return False
    return bool(
        CSV_PATH_PATTERN.search(path) or files.count_matching(spark, path, "*.csv*")
    )


def _quoted_column(field: StructField) -> Column:
    return col("`" + field.name.replace("`", "``") + "`")


def _cast_to_declared_type(
    stored_field: StructField, declared_field: StructField
) -> Column:
    column = _quoted_column(stored_field)
    if stored_field.dataType != declared_field.dataType:
        if stored_field.dataType == StringType():
            column = when(~column.isin(*NULL_MARKERS), column)
        column = column.cast(declared_field.dataType)
    return column.alias(declared_field.name)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_small_df(spark, [], schema.toDDL())
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model scores) via Arrow, so reads need no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write CSV files with headers, optionally gzipped, overwriting any previous output."""
    check_safe_to_overwrite(df.sparkSession, path)
    df.write.csv(
        str(path),
        mode="overwrite",
        compression="gzip" if gzip else None,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_OPTIONS,
    )


def write_parquet(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write a Parquet folder, overwriting any previous output, and read it back."""
    check_safe_to_overwrite(df.sparkSession, path)
    df.write.parquet(str(path), mode="overwrite", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def check_safe_to_overwrite(
    spark: SparkSession, path: str, output_glob: str = "part-*"
) -> None:
    """Raise if the path holds more than previous output, so a typo cannot delete unrelated data."""
    if files.count_matching(spark, path, "[^_.]*") > files.count_matching(
        spark, path, output_glob
    ):
        raise FileExistsError(
            f"{path} is not an earlier output: it holds more than {output_glob}"
        )
