"""A partitioned Parquet table that is updated by overwriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from panelforge.sources import files
from panelforge.sources.tables import check_safe_to_overwrite, read_or_empty

# Takes the affected partitions' stored rows and the changes; returns those partitions' new rows.
CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

# Number of partitions a task can write concurrently before it falls back to sorting its rows.
MAX_OPEN_WRITERS = 48
MAX_OPEN_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet folder that any tool can read. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_column: str

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame before the first write."""
        return read_or_empty(self.spark, self.path, self.schema)

    def replace_all(self, df: DataFrame, gather: bool = True) -> None:
        """Overwrite the entire table with ``df``.

        With ``gather=False`` there is no shuffle, and each task writes a file in every partition.
        """
        check_safe_to_overwrite(self.spark, self.path, f"{self.partition_column}=*")
        self._write(df, "static", gather)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(df, "dynamic")

    def replace_partition(self, partition_value: int, df: DataFrame) -> None:
        """Overwrite a single partition, leaving it empty if ``df`` has no rows for it."""
        partition_path = files.join(
            self.path, f"{self.partition_column}={partition_value}"
        )
        check_safe_to_overwrite(self.spark, partition_path)
        partition_df = df.filter(col(self.partition_column) == partition_value).select(
            *self.schema.names
        )
        partition_df.drop(self.partition_column).write.parquet(
            partition_path, mode="overwrite"
        )

    def merge(self, change_id: str, changes_df: DataFrame, combine: CombineFn) -> bool:
        """Apply a change set exactly once. Return False if it was already applied.

        The affected partitions are fully staged before any stored file is replaced. A failure
        during staging leaves the table unchanged; after staging, the next merge recovers from the
        staged data. A commit marker per ``change_id`` records what has been applied, and a merge
        that commits deletes the data it staged.
        """
        for pending_marker in files.list_matching(
            self.spark, self._staged, "_change-*"
        ):
            self._publish(pending_marker)
        marker = "_change-" + quote(change_id, safe="")
        if self._is_applied(marker):
            return False

        changes_df = changes_df.persist()
        try:
            partitions = [
                row[0]
                for row in changes_df.select(self.partition_column).distinct().collect()
            ]
            stored_df = self.read().filter(col(self.partition_column).isin(partitions))
            merged_df = combine(stored_df, changes_df).select(*self.schema.names)
            remove_staged = files.write_temporary_table(merged_df, self._staged)
        finally:
            changes_df.unpersist()
        files.touch(self.spark, files.join(self._staged, marker))
        self._publish(marker)
        remove_staged()
        return True

    @property
    def _staged(self) -> str:
        return files.join(self.path, "_merges", "staged")

    @property
    def _applied(self) -> str:
        return files.join(self.path, "_merges", "applied")

    def _is_applied(self, marker: str) -> bool:
        return files.exists(self.spark, files.join(self._applied, marker))

    def _publish(self, marker: str) -> None:
        if not self._is_applied(marker):
            self.replace_partitions(
                self.spark.read.schema(self.schema).parquet(self._staged)
            )
            files.touch(self.spark, files.join(self._applied, marker))

    def _write(self, df: DataFrame, overwrite_mode: str, gather: bool = True) -> None:
        df = df.select(*self.schema.names)
        if gather:
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", self.partition_column)
        with _unsorted_writes(self.spark):
            df.write.option("partitionOverwriteMode", overwrite_mode).parquet(
                self.path, mode="overwrite", partitionBy=self.partition_column
            )


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers to skip the sort, unless the session already sets a limit."""
    if spark.conf.get(MAX_OPEN_WRITERS_KEY, None) is not None:
        yield
        return
    spark.conf.set(MAX_OPEN_WRITERS_KEY, MAX_OPEN_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(MAX_OPEN_WRITERS_KEY)
