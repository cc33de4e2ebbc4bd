"""Strict parsing of individual CSV lines.

``from_csv`` silently repairs stray quotes and trims numbers. Ingestion must quarantine such lines,
so these expressions accept only RFC 4180 quoting and plain ASCII numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType

# Strings that represent a missing numeric value in the exports.
NULL_MARKERS = ("", "NA", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_record(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Return null if it is null, empty or misquoted."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return (
        when(line == "", None)
        .when(~line.contains('"'), split(line, ","))
        .when(line.rlike(RECORD_PATTERN), quoted_fields)
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def to_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse an integer, returning null if it is malformed or out of range for ``data_type``."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def to_decimal(text: Column) -> Column:
    """Parse plain decimal notation as a double, returning null if it is malformed."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
