"""End-to-end tests for the CLI commands. ``load`` is covered in ``test_jobs.py``."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from panelforge import cli
from panelforge.plans import ingest
from panelforge.queries import lags, panels, profiling, streams
from tests.comparing import assert_same_rows, run_sql
from tests.test_jobs import TINY_MODEL_CONFIG


@pytest.fixture(scope="module")
def command(spark, tmp_path_factory):
    """Provide a CLI runner that uses a tiny model and returns a new output directory per call."""
    config_path = tmp_path_factory.mktemp("settings") / "tiny.toml"
    config_path.write_text(TINY_MODEL_CONFIG)

    def run(*args) -> Path:
        out = tmp_path_factory.mktemp("out")
        cli.main(list(map(str, [*args, "--out", out, "--config", config_path])))
        return out

    return run


@pytest.fixture(scope="module")
def finished_run(command, awkward_dir) -> Path:
    return command("run", "--data", awkward_dir)


def test_run_writes_date_profile_and_rank_reproduces_ranking(command, finished_run):
    assert len(pd.read_parquet(finished_run / "profile/dates")) == 2
    rank_out = command("rank", "--table", finished_run / "features/table")
    ranking = pd.read_parquet(finished_run / "ranking/importance")
    assert ranking["split_count"].sum() > 0
    assert pd.read_parquet(rank_out / "importance").equals(ranking)


def test_explain_uses_saved_model(command, finished_run):
    table_path = finished_run / "features/table"
    model_path = finished_run / "ranking/model"
    out = command("explain", "--table", table_path, "--model", model_path)
    ranking = pd.read_parquet(finished_run / "ranking/importance").query(
        "split_count > 0"
    )
    split_counts = dict(zip(ranking["feature"], ranking["split_count"]))
    assert (
        pd.read_parquet(out / "nodes")["feature"].value_counts().to_dict()
        == split_counts
    )
    assert set(pd.read_parquet(out / "gain").query("gain_share > 0")["feature"]) == set(
        split_counts
    )
    overall_rmse = (
        pd.read_parquet(out / "segments").query("segment == 'all'")["rmse"].item()
    )
    assert list(pd.read_parquet(out / "permutation")["base_rmse"]) == pytest.approx(
        [overall_rmse] * 32
    )


def test_forecast_scores_all_pairs_consistently_with_new_or_saved_model(
    command, finished_run, awkward_dir
):
    def run_forecast(*options) -> pd.DataFrame:
        out = command("forecast", "--data", awkward_dir, *options)
        assert (out / "model").exists() != bool(options)
        return pd.concat(
            map(pd.read_csv, (out / "forecast").glob("*.csv"))
        ).sort_values("id")

    fitted = run_forecast()
    loaded = run_forecast("--model", finished_run / "ranking/model")
    assert list(fitted.columns) == ["id", "forecast"]
    assert list(fitted["id"]) == sorted(
        pd.read_parquet(f"{awkward_dir}/score_pairs.parquet")["id"]
    )
    assert fitted["forecast"].between(0, 20).all()
    assert list(loaded["forecast"]) == pytest.approx(list(fitted["forecast"]))


def test_select_by_information_keeps_requested_feature_count(command, finished_run):
    out = command(
        "select", "--table", finished_run / "features/table", "--by-information", 5
    )
    assert 5 < len(pd.read_parquet(out / "selected").columns) <= 5 + 4


def test_continue_fit_output_supports_forecast_and_explain(
    command, finished_run, awkward_dir
):
    table_path = finished_run / "features/table"
    initial_nodes_path = f"{awkward_dir}/model_nodes.parquet"
    nodes_path = (
        command("continue-fit", "--table", table_path, "--nodes", initial_nodes_path)
        / "nodes"
    )
    forecast_out = command("forecast", "--data", awkward_dir, "--nodes", nodes_path)
    predictions = (
        pd.read_parquet(forecast_out / "predictions").set_index("id").sort_index()
    )
    csv_forecast = pd.concat(
        pd.read_csv(part, index_col="id")
        for part in forecast_out.glob("forecast/*.csv")
    )
    pd.testing.assert_frame_equal(csv_forecast.sort_index(), predictions[["forecast"]])
    assert 0 < predictions["forecast"].count() < len(predictions)

    out = command("explain-forecast", "--data", awkward_dir, "--nodes", nodes_path)
    contributions = pd.read_parquet(out / "contributions").groupby("id")
    totals = contributions["contribution"].sum() + contributions["baseline"].first()
    assert list(totals) == pytest.approx(list(predictions["prediction"]))
    assert len(pd.read_parquet(out / "contribution_summary")) == 32


def test_dependence_curves_cover_all_pairs_for_each_feature(command, awkward_dir):
    nodes_path = f"{awkward_dir}/model_nodes.parquet"
    out = command("dependence", "--data", awkward_dir, "--nodes", nodes_path)
    pairs = pd.read_parquet(f"{awkward_dir}/score_pairs.parquet")
    curves = pd.read_parquet(out / "dependence").groupby("feature")
    assert list(curves["row_count"].sum()) == [len(pairs)] * 32
    swing = pd.read_parquet(out / "dependence_summary").set_index("feature")["swing"]
    assert swing["item_id"] > 0 == swing["delta_price_lag"]


def test_associations_and_monotonicity_of_raw_sales(command, awkward_dir, tmp_path):
    sales_path = f"{awkward_dir}/daily_sales.parquet"
    out = command("associations", "--sales", sales_path)
    expected = run_sql(profiling.CATEGORICAL_ASSOCIATIONS_SQL, awkward_dir)
    assert_same_rows(pq.read_table(out / "cramers_v"), expected)
    assert len(pd.read_parquet(out / "kendall_tau")) == 10

    finite_sales = pd.read_parquet(sales_path).query(
        "abs(item_price) < inf and abs(item_cnt_day) < inf"
    )
    finite_sales.to_csv(tmp_path / "sales.csv")
    finite_sales.to_parquet(tmp_path / "sales.parquet")
    from_csv = command("monotonicity", "--files", tmp_path / "sales.csv")
    from_parquet = command("monotonicity", "--parquet", tmp_path / "sales.parquet")
    assert_same_rows(
        *[pq.read_table(out / "monotonicity") for out in (from_csv, from_parquet)]
    )


def test_panel_lags_computes_lags_from_stored_panel(command, awkward_dir):
    panel_path = command("store-panel", "--sales", f"{awkward_dir}/daily_sales.parquet")
    pairs_path = f"{awkward_dir}/score_pairs.parquet"
    actual = pq.read_table(
        command("panel-lags", "--panel", panel_path, "--score-pairs", pairs_path)
        / "lags"
    )
    assert_same_rows(actual, run_sql(lags.TARGET_AND_ITEM_LAGS_SQL, awkward_dir))


def test_refresh_accepts_new_score_pairs(command, awkward_dir, tmp_path):
    out = command("store-features", "--data", awkward_dir)
    pairs_path = tmp_path / "pairs.csv"
    pairs_path.write_text("item_id,shop_id,id\n5,2,77\n")
    cli.main(
        [
            "refresh",
            "--data",
            awkward_dir,
            "--score-pairs",
            str(pairs_path),
            "--out",
            str(out),
        ]
    )
    assert list(pd.read_parquet(out / "table/date_block_num=34")["score_id"]) == [77]


def test_first_merge_creates_panel(command, awkward_dir):
    out = command(
        "merge", "--sales", f"{awkward_dir}/daily_sales.parquet", "--delivery-id", "a"
    )
    assert len(pd.read_parquet(out)) == len(
        run_sql(panels.MONTHLY_PANEL_SQL, awkward_dir)
    )


def test_stream_commands_match_batch_row_counts(command, awkward_dir, tmp_path):
    (tmp_path / "sales.parquet").write_bytes(
        Path(awkward_dir, "daily_sales.parquet").read_bytes()
    )
    profile_out = command("stream", "arrival-profile", "--feed", tmp_path)
    items_path = f"{awkward_dir}/catalog_items.parquet"
    clean_out = command("stream-clean", "--feed", tmp_path, "--items", items_path)
    for out, sql in (
        (profile_out, streams.ARRIVAL_PROFILE_SQL),
        (clean_out, streams.CATEGORISED_SALES_SQL),
    ):
        assert len(pd.read_parquet(out / "table")) == len(run_sql(sql, awkward_dir))


def test_query_writes_result(spark, awkward_dir, tmp_path):
    cli.main(
        ["query", "shop_city_codes", "--data", awkward_dir, "--out", str(tmp_path)]
    )
    actual = pd.read_parquet(tmp_path / "shop_city_codes")
    assert list(actual.columns) == ["shop_id", "city", "city_code"]
