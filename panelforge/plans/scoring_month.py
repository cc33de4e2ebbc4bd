"""Store features partitioned by month and refresh the scoring month when new pairs arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from panelforge.columns import MONTH
from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.operators.cleaning import clean_daily_sales
from panelforge.operators.features import build_feature_rows, build_feature_schema
from panelforge.operators.monthly import ALL_MEASURES, compute_monthly_totals
from panelforge.operators.panel import build_panel_from_totals
from panelforge.sources import files
from panelforge.sources.inputs import Inputs
from panelforge.sources.partitioned import PartitionedTable
from panelforge.sources.schemas import LONG, make_schema
from panelforge.sources.scratch import scratch_scope
from panelforge.sources.tables import write_parquet

TABLE = "table"
SALES_TOTALS = "sales_totals"


def get_monthly_feature_table(
    spark: SparkSession, folder: str, config: Config = DEFAULT_CONFIG
) -> PartitionedTable:
    """Return the feature table, partitioned by month and including ``score_id``."""
    schema = StructType([*make_schema(score_id=LONG), *build_feature_schema(config)])
    return PartitionedTable(spark, files.join(folder, TABLE), schema, MONTH)


@scratch_scope()
def store_features(
    inputs: Inputs, folder: str, config: Config = DEFAULT_CONFIG
) -> None:
    """Write the full feature table partitioned by month, overwriting any existing one.

    Monthly sales totals, including those of the warm-up months, are stored alongside it.
    """
    totals = compute_monthly_totals(
        clean_daily_sales(inputs.sales, config), ALL_MEASURES
    )
    stored_totals = write_parquet(totals, files.join(folder, SALES_TOTALS))
    table = get_monthly_feature_table(totals.sparkSession, folder, config)
    # Avoid a shuffle: these wide rows are many times larger in shuffle files than in Parquet.
    table.replace_all(_features(stored_totals, inputs, config), gather=False)


@scratch_scope()
def refresh_scoring_month(
    inputs: Inputs, folder: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Overwrite the scoring month partition with features for the given pairs and read it back.

    Features are computed from the stored totals, so they are consistent with the stored history and
    the raw sales are not rescanned. No historical panel rows are generated, read or written.
    """
    spark = inputs.score_pairs.sparkSession
    stored_totals = spark.read.parquet(files.join(folder, SALES_TOTALS))
    table = get_monthly_feature_table(spark, folder, config)
    table.replace_partition(
        config.score_month, _features(stored_totals, inputs, config)
    )
    return table.read().filter(col(MONTH) == config.score_month)


def _features(totals: DataFrame, inputs: Inputs, config: Config) -> DataFrame:
    non_sales_inputs = (
        inputs.score_pairs,
        inputs.shops,
        inputs.items,
        inputs.categories,
    )
    return build_feature_rows(
        build_panel_from_totals(totals, *non_sales_inputs, config=config)
    )
