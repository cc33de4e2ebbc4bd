"""Schemas and reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from panelforge.sources.schemas import DOUBLE, LONG, STRING, make_schema
from panelforge.sources.tables import locate_table, read_table

# Required columns and types for each table. Additional columns are read unchanged.
REQUIRED_SCHEMAS = {
    "documents": make_schema(doc_id=LONG, text=STRING),
    "labels": make_schema(doc_id=LONG),
    "benchmark": make_schema(text=STRING),
    "embeddings": make_schema(vec_id=LONG, embedding=ArrayType(DOUBLE)),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return read_table(
        spark,
        locate_table(spark, data_dir, name),
        REQUIRED_SCHEMAS[name],
        keep_others=True,
    )
