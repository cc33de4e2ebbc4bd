"""Writes partitioned by month buffer few rows in memory."""

from __future__ import annotations

import pyarrow.parquet as pq

from panelforge.sources.partitioned import PartitionedTable

MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_partitioned_writes_use_concurrent_writers_and_restore_session_config(
    spark, tmp_path, monkeypatch
):
    df = spark.range(0, 340, 1, 2).selectExpr("id", "int(id % 34) AS month")
    writer_limits = []
    original_parquet = type(df.write).parquet

    def parquet_spy(writer, *args, **kwargs):
        writer_limits.append(int(spark.conf.get(MAX_WRITERS_CONFIG_KEY)))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(type(df.write), "parquet", parquet_spy)
    table = PartitionedTable(spark, str(tmp_path), df.schema, "month")
    table.replace_all(df)
    table.replace_partitions(df.filter("id = 5"))
    assert len(writer_limits) == 2 and min(writer_limits) > 34
    assert spark.conf.get(MAX_WRITERS_CONFIG_KEY) == "0"
    assert len(pq.read_table(tmp_path)) == 331
