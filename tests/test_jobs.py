"""Tests for batch job outputs, idempotency and failure recovery."""

from __future__ import annotations

import logging
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pyarrow.csv
import pyarrow.parquet
import pytest

from panelforge import InputPaths, cli
from panelforge.plans import deliveries, ingest, scoring_month
from panelforge.sources import files, schemas
from panelforge.sources.partitioned import PartitionedTable
from panelforge.sources.tables import create_small_df
from tests.comparing import assert_same_rows

TINY_MODEL_CONFIG = "[boosting]\nmax_rounds = 2\nmax_depth = 2\nmin_leaf_rows = 5"


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def test_refresh_overwrites_only_scoring_month_partition(spark, awkward_dir, tmp_path):
    inputs = InputPaths(awkward_dir).read(spark)
    output_dir = str(tmp_path)
    scoring_month.store_features(inputs, output_dir)
    table = scoring_month.get_monthly_feature_table(spark, output_dir)
    snapshot = table.read().toArrow()
    history_files = list_data_files(tmp_path) - list_data_files(
        tmp_path / "table/date_block_num=34"
    )

    empty_inputs = replace(inputs, sales=None, score_pairs=inputs.score_pairs.limit(0))
    assert scoring_month.refresh_scoring_month(empty_inputs, output_dir).count() == 0
    scoring_month.refresh_scoring_month(inputs, output_dir)
    assert_same_rows(table.read(), snapshot)
    assert history_files < list_data_files(tmp_path)


@pytest.fixture
def sales_of(spark):
    def build_sales_df(*records):
        rows = [
            (month, shop, item, 5.0, float(units))
            for month, shop, item, units in records
        ]
        return create_small_df(spark, rows, schemas.SALES.toDDL())

    return build_sales_df


EXISTING_ROWS = [(0, 2, 1, 10), (0, 2, 1, 10), (0, 2, 1, 5), (1, 2, 1, 1), (2, 2, 1, 4)]
INCOMING_ROWS = [(0, 2, 1, -2), (0, 3, 7, 1), (1, 2, 1, 2)]
EXPECTED_MERGED_ROWS = [
    (0, 2, 1, 20, "unchanged"),
    (0, 2, 7, 0, "inserted"),
    (0, 3, 1, 0, "inserted"),
    (0, 3, 7, 1, "inserted"),
    (1, 2, 1, 3, "updated"),
    (2, 2, 1, 4, "unchanged"),
]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(sales_of, tmp_path):
    deliveries.store_panel(sales_of(*EXISTING_ROWS), str(tmp_path))
    unaffected_files = list_data_files(tmp_path / "date_block_num=2")
    for _ in range(2):
        merged_df = deliveries.merge_delivery(
            sales_of(*INCOMING_ROWS), "2023/10: a", str(tmp_path)
        )
        assert sorted(merged_df.collect()) == EXPECTED_MERGED_ROWS
    assert list_data_files(tmp_path / "date_block_num=2") == unaffected_files


def test_merge_can_be_retried_after_partial_write(sales_of, tmp_path, monkeypatch):
    replace_partitions = PartitionedTable.replace_partitions

    def fail_after_one_partition(table, df):
        replace_partitions(table, df.where("date_block_num = 1"))
        raise InterruptedError

    deliveries.store_panel(sales_of(*EXISTING_ROWS), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace_partitions", fail_after_one_partition)
        deliveries.merge_delivery(sales_of(*INCOMING_ROWS), "a", str(tmp_path))
    merged_df = deliveries.merge_delivery(sales_of(*INCOMING_ROWS), "a", str(tmp_path))
    assert sorted(merged_df.collect()) == EXPECTED_MERGED_ROWS


def test_load_quarantines_malformed_lines_with_raw_text(spark, awkward_dir, tmp_path):
    source = f"{awkward_dir}/item_csv_lines.parquet"
    cli.main(["load", "items", "--lines", source, "--out", str(tmp_path)])
    loaded, rejected = (
        pd.read_parquet(tmp_path / n)
        for n in (ingest.LOADED_DIR, ingest.QUARANTINE_DIR)
    )
    assert set(loaded["item_name"]) == {'Набор "Ёлка", 7"', " NA ", "NaN", None, '"'}
    assert dict(zip(rejected["line_text"], rejected["status"])) == {
        "NA,2,NA": "bad_value",
        'Набор 7",6,7': "bad_shape",
        "x,,1": "bad_value",
        "x,1,2": "bad_header",
        "1,2,3,4,5": "bad_header",
    }
    assert set(rejected["input"]) == {"items"}


def test_load_preserves_line_numbers_across_file_splits(
    spark, tmp_path, as_if_huge, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 512)
    (tmp_path / "in").mkdir()
    for name in ("a.csv", "b.csv"):
        rows = [f"{line_no},{name},1" for line_no in range(2, 200)]
        (tmp_path / "in" / name).write_text(
            "\r\n".join([",".join(schemas.ITEMS.names), *rows])
        )
    cli.main(["load", "items", "--files", str(tmp_path / "in"), "--out", str(tmp_path)])
    loaded = pd.read_parquet(tmp_path / ingest.LOADED_DIR)
    assert len(loaded) == 2 * 198
    assert (loaded["line_no"] == loaded["item_id"]).all()
