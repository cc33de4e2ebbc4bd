"""Test that a panel bucketed by item produces the standard lag features without a shuffle."""

from __future__ import annotations

import pytest

from panelforge import Config, build_panel
from panelforge.operators.means import add_mean_lags
from panelforge.operators.target import add_target_with_lags
from panelforge.plans.bucketed_panel import (
    PANEL_TABLE_NAME,
    get_panel_table,
    store_panel,
    compute_lags_from_table,
)
from panelforge.sources.tables import load_table
from tests.comparing import assert_same_rows, executed_plan


@pytest.fixture(scope="module")
def folder(spark, awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("stored") / "the shop's panel"
    store_panel(load_table(spark, awkward_dir, "daily_sales"), str(folder), buckets=5)
    return folder


def get_downstream_operators(plan: str, marker: str) -> list[list[str]]:
    """For each plan line containing `marker`, list the operators from that node to the root."""
    operator_paths, path = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        path = [*path[: (len(line) - len(node)) // 3], node.split(" ")[0]]
        if marker in line:
            operator_paths.append(path[::-1])
    return operator_paths


def test_new_session_computes_custom_lags_without_shuffle(spark, awkward_dir, folder):
    config = Config(lags=(4, 9))
    actual_df = compute_lags_from_table(
        get_panel_table(spark.newSession(), str(folder)), config=config
    )
    assert "Exchange" not in executed_plan(actual_df)
    panel = build_panel(load_table(spark, awkward_dir, "daily_sales"), config=config)
    assert_same_rows(
        actual_df, add_mean_lags(add_target_with_lags(panel), ["item"]).rows()
    )
    assert not spark.catalog.listTables(pattern="panelforge*")


def test_lags_with_score_pairs_reuse_bucket_partitioning(spark, awkward_dir, folder):
    pairs_df = load_table(spark, awkward_dir, "score_pairs")
    plan = executed_plan(
        compute_lags_from_table(get_panel_table(spark, str(folder)), pairs_df)
    )
    history_ops, scoring_ops = get_downstream_operators(plan, "SelectedBucketsCount")
    assert "Exchange" not in history_ops
    assert (
        scoring_ops[: scoring_ops.index("Exchange")].count("Window")
        == scoring_ops.count("Window")
        == 2
    )


def test_overwrite_replaces_bucket_layout_and_read_rejects_incomplete_write(
    spark, folder, tmp_path
):
    panel_df = get_panel_table(spark, str(folder)).read()
    table = get_panel_table(spark, str(tmp_path))
    panel_df.write.parquet(table.path)
    with pytest.raises(FileNotFoundError, match="completely written"):
        table.read()
    for num_buckets in (7, 2):
        table.replace_all(panel_df, num_buckets)
    assert (
        table.buckets() == len(list((tmp_path / PANEL_TABLE_NAME).glob("part-*"))) == 2
    )
    assert_same_rows(table.read(), panel_df)
