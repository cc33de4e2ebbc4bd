"""Streaming jobs match the batch results regardless of arrival order or restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from panelforge.columns import MONTH
from panelforge.queries import streams
from panelforge.sources import schemas
from panelforge.sources.runs import RunTable
from panelforge.sources.tables import load_table
from panelforge.streaming import intake, totals
from panelforge.streaming.feed import SHUFFLE_PARTITIONS_KEY, read_feed, replay
from tests.comparing import assert_same_rows, run_sql
from tests.sample_data import make_edge_case_sales, make_sales_row, write_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a file to the feed and opens the feed as a stream."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def add_file(rows):
        write_rows(
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
            rows,
            schemas.DATED_SALES,
        )
        return read_feed(spark, feed_dir, files_per_batch=1)

    return add_file


@pytest.fixture
def run_with_a_crash(deliver, tmp_path, monkeypatch):
    """Run a job that fails between writing and committing its first batch, then restart it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("made-up failure")

        return original_foreach_batch(writer, write_and_fail)

    def run(job):
        rows = make_edge_case_sales()
        output_dir = str(tmp_path / "out")
        random.Random(1).shuffle(rows)
        expect_failure = pytest.raises(StreamingQueryException, match="made-up")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            job(deliver(rows[:1000]), output_dir)
        return job(deliver(rows[1000:]), output_dir)

    return run


@pytest.mark.parametrize(
    "job, sql",
    [
        (totals.keep_monthly_sales, streams.MONTHLY_TARGETS_SQL),
        (totals.keep_price_deltas, streams.LATEST_PRICE_DELTAS_SQL),
        (totals.keep_pair_recency, streams.PAIR_RECENCY_SQL),
        (intake.keep_arrival_profile, streams.ARRIVAL_PROFILE_SQL),
    ],
    ids=["monthly_sales", "price_deltas", "pair_recency", "arrival_profile"],
)
def test_batch_retry_is_idempotent(run_with_a_crash, awkward_dir, job, sql):
    assert_same_rows(run_with_a_crash(job), run_sql(sql, awkward_dir))


def test_rows_are_accepted_or_quarantined_exactly_once(
    spark, run_with_a_crash, awkward_dir, tmp_path
):
    items = load_table(spark, awkward_dir, "catalog_items")
    valid_df = run_with_a_crash(
        lambda sales, output_dir: intake.keep_clean_sales(sales, items, output_dir)
    )
    assert_same_rows(valid_df, run_sql(streams.CATEGORISED_SALES_SQL, awkward_dir))
    quarantined_pdf = pd.read_parquet(tmp_path / "out" / intake.QUARANTINE_DIR)
    assert valid_df.count() + len(quarantined_pdf) == len(make_edge_case_sales())
    assert (tmp_path / "out/table/date_block_num=33").is_dir()


def test_multi_file_table_is_replayed_in_place(spark, deliver, tmp_path):
    for month in range(4):
        deliver([make_sales_row(month, 2, 1, 9.0, 1.0)])
    original_shuffle_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    with replay(spark, str(tmp_path / "feed"), batches=2) as feed:
        assert intake.keep_arrival_profile(feed, str(tmp_path / "out")).count() == 4
    assert (
        str(tmp_path / "feed") in (tmp_path / "out/checkpoint/sources/0/1").read_text()
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == original_shuffle_partitions


def test_late_return_retracts_sale_month_from_recency(deliver, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_feed = deliver(
        [make_sales_row(3, 2, 1, 9.0, 1.0), make_sales_row(30, 2, 1, 9.0, 2.0)]
    )
    assert totals.keep_pair_recency(initial_feed, output_dir).collect() == [
        (2, 1, 2, 3, 30, 4)
    ]
    feed_with_return = deliver([make_sales_row(30, 2, 1, 9.0, -2.0, days_late=100)])
    assert totals.keep_pair_recency(feed_with_return, output_dir).collect() == [
        (2, 1, 1, 3, 3, 31)
    ]


def write_feed(feed_dir: Path, num_files: int) -> list[Path]:
    """Write the edge-case sales across `num_files` files, with the month as a 64-bit integer."""
    feed_dir.mkdir()
    widened_schema = StructType(
        [StructField(MONTH, schemas.LONG), *schemas.DATED_SALES[1:]]
    )
    paths = [feed_dir / f"day {file_index}.parquet" for file_index in range(num_files)]
    for file_index, path in enumerate(paths):
        write_rows(path, make_edge_case_sales()[file_index::num_files], widened_schema)
    return paths


@pytest.mark.parametrize("files", [1, 2, 3, 10])
def test_result_is_independent_of_file_count(spark, awkward_dir, tmp_path, files):
    write_feed(tmp_path / "feed", files)
    with replay(spark, str(tmp_path / "feed")) as feed:
        deltas = totals.keep_price_deltas(feed, str(tmp_path / "out"))
    assert_same_rows(deltas, run_sql(streams.LATEST_PRICE_DELTAS_SQL, awkward_dir))


def test_file_with_missing_column_is_reported_and_counted_once_after_fix(
    spark, awkward_dir, tmp_path
):
    invalid_path = write_feed(tmp_path / "feed", 3)[1]
    original_table = pq.read_table(invalid_path)
    pq.write_table(original_table.rename_columns({"item_price": "price"}), invalid_path)

    def run():
        return totals.keep_monthly_sales(
            read_feed(spark, invalid_path.parent, 1), str(tmp_path / "out")
        )

    with pytest.raises(
        StreamingQueryException, match="1.parquet lacks the column item_price"
    ):
        run()
    pq.write_table(original_table, invalid_path)
    assert_same_rows(run(), run_sql(streams.MONTHLY_TARGETS_SQL, awkward_dir))
    assert all(
        path.name.startswith("run-") for path in (tmp_path / "out/table").iterdir()
    )


@pytest.mark.parametrize(
    "job, month",
    [
        (totals.keep_pair_recency, 4),
        (totals.keep_price_deltas, 4),
        (totals.keep_monthly_sales, 3),
    ],
)
def test_small_batch_writes_only_changed_rows(deliver, tmp_path, job, month):
    table_dir = tmp_path / "out/table"
    job(
        deliver([make_sales_row(3, 2, item, 9.0, 1.0) for item in range(5000)]),
        str(table_dir.parent),
    )
    files_before = set(table_dir.rglob("*.parquet"))
    small_batch = [make_sales_row(month, 2, item, 8.0, 1.0) for item in range(20)]
    result_df = job(deliver(small_batch), str(table_dir.parent))
    files_after = set(table_dir.rglob("*.parquet"))
    assert files_before < files_after and result_df.count() == 5000
    assert (
        sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == 20
    )


def test_runs_are_compacted_and_incomplete_run_is_ignored(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").sum("n").toDF("id", "n")

    schema = schemas.make_schema(id=schemas.LONG, n=schemas.LONG)
    table = RunTable(spark, str(tmp_path), schema, sum_by_id)
    spark.range(1).selectExpr("id", "99L AS n").write.parquet(str(tmp_path / "run-1"))
    for batch_id in range(7):
        changes = spark.range(9 * batch_id, 9 * batch_id + 10).selectExpr(
            "id", "1L AS n"
        )
        assert table.append(batch_id, changes)
    assert not table.append(6, table.read())
    assert table.read().selectExpr("count(*)", "sum(n)").first() == (64, 70)
    assert len(table.runs()) <= 2 and len(list(tmp_path.iterdir())) <= 3
