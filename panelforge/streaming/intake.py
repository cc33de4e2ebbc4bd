"""Streaming jobs that clean the raw feed and profile it by arrival date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, to_date, trunc
from pyspark.sql.types import DateType, StructType

from panelforge.columns import (
    CATEGORY,
    ITEM,
    MONTH,
    PRICE,
    RECEIVED_AT,
    SALE_DATE,
    UNITS,
)
from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.functions.numeric import is_missing
from panelforge.operators.cleaning import (
    KEPT,
    clean_daily_sales,
    cleaning_outcome,
    is_within_limits,
)
from panelforge.operators.joins import make_lookup_join
from panelforge.sources import files
from panelforge.sources.schemas import DOUBLE, LONG, SALES, make_schema
from panelforge.sources.tables import read_or_empty, write_parquet
from panelforge.streaming.feed import TABLE, process_available_batches

QUARANTINE_DIR = "quarantine"

CLEAN_SALES_SCHEMA = StructType(
    [*SALES, *make_schema(revenue=DOUBLE, item_category_id=LONG)]
)
ARRIVAL_STATS_SCHEMA = make_schema(
    arrival_date=DateType(),
    row_count=LONG,
    missing_rows=LONG,
    outlier_rows=LONG,
    late_rows=LONG,
    past_month_rows=LONG,
)


def keep_clean_sales(
    sales: DataFrame, items: DataFrame, folder: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Append valid rows, with their category, to a table partitioned by month; quarantine the rest.

    Each batch overwrites only its own ``batch_id`` partitions, so retries are idempotent.
    """
    join_category = make_lookup_join(items.select(ITEM, CATEGORY), [ITEM])

    def write_partitions(
        df: DataFrame, table_name: str, batch_id: int, *partition_by: str
    ) -> None:
        writer = df.withColumn("batch_id", lit(batch_id)).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            files.join(folder, table_name),
            mode="overwrite",
            partitionBy=[*partition_by, "batch_id"],
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid_df = join_category(clean_daily_sales(batch, config))
        write_partitions(
            valid_df.select(*CLEAN_SALES_SCHEMA.names), TABLE, batch_id, MONTH
        )
        outcome_df = batch.withColumn("outcome", cleaning_outcome(config))
        write_partitions(
            outcome_df.filter(col("outcome") != KEPT), QUARANTINE_DIR, batch_id
        )

    process_available_batches(sales, folder, write_batch)
    return read_or_empty(
        sales.sparkSession, files.join(folder, TABLE), CLEAN_SALES_SCHEMA
    )


def keep_arrival_profile(
    sales: DataFrame, folder: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Maintain counts of total, incomplete, outlier and late rows per arrival date.

    The state holds one row per day, and the small output table is overwritten after each batch.
    """
    arrival_date = to_date(RECEIVED_AT)
    sale_date = col(SALE_DATE)
    has_missing = is_missing(col(PRICE)) | is_missing(col(UNITS))
    daily_stats = sales.groupBy(arrival_date.alias("arrival_date")).agg(
        count("*").alias("row_count"),
        count_if(has_missing).alias("missing_rows"),
        count_if(~has_missing & ~is_within_limits(config)).alias("outlier_rows"),
        count_if(sale_date < arrival_date).alias("late_rows"),
        count_if(sale_date < trunc(arrival_date, "month")).alias("past_month_rows"),
    )
    path = files.join(folder, TABLE)
    process_available_batches(
        daily_stats, folder, lambda df, _: write_parquet(df, path), mode="complete"
    )
    return read_or_empty(sales.sparkSession, path, ARRIVAL_STATS_SCHEMA)
