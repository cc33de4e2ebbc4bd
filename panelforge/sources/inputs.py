"""Locate and load the five input tables used to build the feature table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelforge.session import run_in_parallel
from panelforge.sources import schemas
from panelforge.sources.tables import locate_table, read_table

# Maps each input to its table name in a data folder.
TABLE_NAMES = {
    "sales": "daily_sales",
    "score_pairs": "score_pairs",
    "shops": "shops",
    "items": "catalog_items",
    "categories": "item_categories",
}


@dataclass(frozen=True)
class Inputs:
    """Raw sales, the shop-item pairs to score and the three lookup tables."""

    sales: DataFrame
    score_pairs: DataFrame
    shops: DataFrame
    items: DataFrame
    categories: DataFrame


@dataclass(frozen=True)
class InputPaths:
    """Input locations. Each defaults to its standard table name in ``folder`` unless overridden.

    ``multi_line`` allows line breaks in the name columns of the three lookup tables (CSV only).
    """

    folder: str | None = None
    sales: str | None = None
    score_pairs: str | None = None
    shops: str | None = None
    items: str | None = None
    categories: str | None = None
    multi_line: bool = False

    def locate(self, spark: SparkSession, name: str) -> str:
        """Return the path of the named input, such as ``"sales"``."""
        if getattr(self, name):
            return getattr(self, name)
        if not self.folder:
            raise ValueError(f"Give a data folder or a path for the {name} table")
        return locate_table(spark, self.folder, TABLE_NAMES[name])

    def read(self, spark: SparkSession) -> Inputs:
        """Read all five inputs with their declared schemas, failing fast on missing columns."""

        def read_input(name: str) -> DataFrame:
            schema = schemas.SCHEMAS_BY_TABLE[TABLE_NAMES[name]]
            multi_line = self.multi_line and name not in ("sales", "score_pairs")
            return read_table(
                spark, self.locate(spark, name), schema, multi_line=multi_line
            )

        return Inputs(*run_in_parallel(spark, read_input, list(TABLE_NAMES)))
