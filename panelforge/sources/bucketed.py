"""Bucketed Parquet tables that support shuffle-free aggregations and joins on the bucket key."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, collect_list, concat, inline, struct
from pyspark.sql.types import StructType

from panelforge.sources import files
from panelforge.sources.tables import check_safe_to_overwrite

BUCKET_MARKER_PREFIX = "_buckets-"


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed by ``key``, with one file per bucket sorted by ``key`` and then ``order``.

    Spark stores bucketing metadata in the catalog, which may not outlive the session. The bucket
    count is therefore saved in a marker file, written last, so any session can open the table by
    path.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    order: Sequence[str] = ()

    def replace_all(self, df: DataFrame, num_buckets: int) -> None:
        """Overwrite the table with ``df``. This is the only time the table is shuffled."""
        check_safe_to_overwrite(self.spark, self.path)
        writer = df.select(self.schema.names).repartition(num_buckets, self.key).write
        writer = writer.bucketBy(num_buckets, self.key).sortBy(self.key, *self.order)
        with self._catalogue_entry() as table_name:
            location = files.qualify_path(self.spark, self.path)
            writer.saveAsTable(table_name, "parquet", "overwrite", path=location)
        files.touch(
            self.spark, files.join(self.path, f"{BUCKET_MARKER_PREFIX}{num_buckets}")
        )

    def buckets(self) -> int:
        """Return the number of buckets, which is also the number of read tasks."""
        markers = files.list_matching(self.spark, self.path, f"{BUCKET_MARKER_PREFIX}*")
        if not markers:
            raise FileNotFoundError(
                f"{self.path} holds no completely written bucketed table"
            )
        return int(markers[0].removeprefix(BUCKET_MARKER_PREFIX))

    def read(self) -> DataFrame:
        """Read the table with bucketing metadata, so Spark knows it is partitioned by the key."""
        with self._catalogue_entry() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet
                CLUSTERED BY ({self.key}) SORTED BY ({", ".join([self.key, *self.order])})
                INTO {self.buckets()} BUCKETS LOCATION :path""",
                {"path": files.qualify_path(self.spark, self.path)},
            )
            return self.spark.table(table_name)

    def gather(self, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the rows of ``new_df`` plus the rows of ``stored_df`` with matching keys.

        Both must have the table's columns. Only ``new_df`` is shuffled and, unlike a union, the
        result stays partitioned by the key. Each key's rows are collected into one array for the
        join, so the number of rows per key must be bounded.
        """
        row_list = collect_list(
            struct(*[name for name in self.schema.names if name != self.key])
        )
        stored_by_key = stored_df.groupBy(self.key).agg(row_list.alias("own"))
        repartitioned_df = new_df.repartition(self.buckets(), self.key)
        new_by_key = repartitioned_df.groupBy(self.key).agg(row_list.alias("new"))
        exploded = inline(concat("new", coalesce("own", array())))
        return new_by_key.join(stored_by_key.hint("merge"), self.key, "left").select(
            self.key, exploded
        )

    @contextmanager
    def _catalogue_entry(self) -> Iterator[str]:
        """Yield a temporary table name. The table is external, so the drop deletes no files."""
        table_name = f"panelforge_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
