"""Read the sales feed, a folder of incoming Parquet files, and process it in micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import StructType

from panelforge import limits
from panelforge.sources import files, schemas
from panelforge.sources.parquet_files import MISSING_COLUMN_SENTINELS
from panelforge.sources.scratch import create_scratch_folder, scratch_scope

TABLE = "table"
CHECKPOINT_DIR = "checkpoint"

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the raw sales in a feed folder as a stream with the declared schema.

    Integer columns may have any width. If a column that the job reads is missing from a file or has
    an incompatible type, the job fails with an error that names the file. The failed batch is not
    committed, so its rows are processed once the file is fixed.
    """
    read_schema, validated_columns = StructType(), []
    for field in schemas.DATED_SALES:
        read_type = schemas.LONG if field.dataType == schemas.INT else field.dataType
        sentinel = MISSING_COLUMN_SENTINELS[read_type.simpleString()]
        read_schema.add(field.name, read_type, metadata={"EXISTS_DEFAULT": sentinel})
        error_message = concat(
            "_metadata.file_path", lit(f" lacks the column {field.name}")
        )
        check = when(col(field.name) == expr(sentinel), raise_error(error_message))
        validated_columns.append(
            check.otherwise(col(field.name)).cast(field.dataType).alias(field.name)
        )
    reader = spark.readStream.schema(read_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder)).select(*validated_columns)


@contextmanager
def replay(spark: SparkSession, path: str, batches: int = 3) -> Iterator[DataFrame]:
    """Replay a Parquet sales table as micro-batches, e.g. to test a job on historical data.

    If there are fewer files than batches, the files are split first. Each keeps its own schema, so
    ``read_feed`` validates every table the same way. A stream's state partition count is fixed at
    startup, so the shuffle partition count is sized to the table while the context is active.
    """
    sales = spark.read.parquet(path)
    row_count = sales.count()
    num_partitions = limits.task_count(spark, row_count)
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    with scratch_scope():
        if _count_parquet_files(spark, path) < batches:
            path = create_scratch_folder(spark, "feed")
            rows_per_file = max(1, math.ceil(row_count / (num_partitions * batches)))
            for file in sales.inputFiles():
                file_df = spark.read.parquet(unquote(file))
                file_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    path, mode="append"
                )
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, num_partitions)
        try:
            yield read_feed(
                spark, path, math.ceil(_count_parquet_files(spark, path) / batches)
            )
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


def _count_parquet_files(spark: SparkSession, folder: str) -> int:
    return files.count_matching(spark, folder, "*.parquet")


def process_available_batches(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``write_batch``, which must be idempotent, with each pending micro-batch and its ID."""
    query = (
        stream.writeStream.foreachBatch(scratch_scope()(write_batch))
        .outputMode(mode)
        .option("checkpointLocation", files.join(folder, CHECKPOINT_DIR))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def drain_idempotently(
    stream: DataFrame,
    folder: str,
    apply_batch: Callable[[DataFrame, int], bool],
    mode: str = "append",
) -> None:
    """Process pending micro-batches with ``apply_batch``, which returns False if it skips a replay."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not apply_batch(batch, batch_id):
            # Spark only commits streaming state for a batch that is fully consumed.
            batch.write.format("noop").mode("append").save()

    process_available_batches(stream, folder, write_batch, mode)
