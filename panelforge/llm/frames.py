"""Column expressions and conventions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, translate, xxhash64


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_columns)


def in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``of``, is ``fold``; false for null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def alias_passthrough_columns(df: DataFrame) -> list[Column]:
    """Alias all input columns to positional names to avoid collisions with internal columns."""
    quoted = ["`" + name.replace("`", "``") + "`" for name in df.columns]
    return [col(name).alias(f"carried_{i}") for i, name in enumerate(quoted)]


def get_passthrough_column(df: DataFrame, name: str) -> Column:
    """Look up a passthrough column by its original name in ``df``, case-insensitively."""
    return col(
        f"carried_{[column.lower() for column in df.columns].index(name.lower())}"
    )


def restore_passthrough_columns(df: DataFrame, **results: Column) -> list[Column]:
    """Restore the original column names and append ``results``, replacing same-named columns."""
    restored = [
        results.pop(name.lower(), col(f"carried_{i}")).alias(name)
        for i, name in enumerate(df.columns)
    ]
    return [*restored, *[result.alias(name) for name, result in results.items()]]


def row_key() -> Column:
    """Build an (id, text hash) key that distinguishes documents even with null or duplicate ids."""
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    return struct(
        doc_id.alias("doc_id"), xxhash64(coalesce(text, lit(""))).alias("text")
    )
