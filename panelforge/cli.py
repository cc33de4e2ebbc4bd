"""Command line for the batch and streaming jobs: ``python -m panelforge <command> --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from panelforge.columns import SALES_NUMERIC_COLUMNS
from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.model.trees import TreeModel
from panelforge.operators.csv_lines import add_line_numbers
from panelforge.operators.monotonicity import monotonicity_in_file_order
from panelforge.plans import (
    bucketed_panel,
    deliveries,
    ingest,
    modelling,
    profile,
    scoring_month,
    serving,
    stages,
)
from panelforge.plans.feature_table import read_feature_table, write_from_csv_files
from panelforge.queries.catalog import all_queries
from panelforge.session import get_session
from panelforge.sources import files, schemas
from panelforge.sources.inputs import TABLE_NAMES, InputPaths
from panelforge.sources.scratch import materialize
from panelforge.sources.tables import read_table, write_parquet
from panelforge.streaming import intake, totals
from panelforge.streaming.feed import read_feed

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 100

STREAMS = {
    "monthly-sales": totals.keep_monthly_sales,
    "price-deltas": totals.keep_price_deltas,
    "pair-recency": totals.keep_pair_recency,
    "arrival-profile": intake.keep_arrival_profile,
}


def _resolve_input_paths(args: Arguments) -> InputPaths:
    own_paths = {name: getattr(args, name) for name in TABLE_NAMES}
    return InputPaths(
        args.data, **own_paths, multi_line=getattr(args, "multi_line", False)
    )


def run(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Run profile, feature table and ranking, skipping the stages that are finished."""
    chosen = args.stage or stages.STAGES
    stages.run_stages(
        spark,
        _resolve_input_paths(args),
        args.out,
        chosen,
        force=args.force,
        config=config,
    ).show()


def features_from_csv(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Build the feature table from raw CSV exports, and quarantine the unreadable lines."""
    write_from_csv_files(spark, _resolve_input_paths(args), args.out, config)


def rank(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Fit and save a model on a written feature table, and rank its features by their splits."""
    ranking = modelling.write_ranking(spark, args.table, args.out, config)
    ranking.orderBy("importance_rank").show(MAX_DISPLAY_ROWS, truncate=False)


def explain(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Write a saved model's nodes, gain and permutation importance, and errors by segment."""
    table = read_feature_table(spark, args.table, config)
    modelling.write_explanations(
        TreeModel.load(spark, args.model), table, args.out, config
    )


def select(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Narrow a written feature table to its best features, by refitting or by information."""
    table = read_feature_table(spark, args.table, config)
    if args.by_information:
        report = modelling.write_information_selection(
            table, args.out, config, args.by_information
        )
    else:
        report = modelling.write_selection(table, args.out, config)
    report.show(MAX_DISPLAY_ROWS, truncate=False)


def reduce(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Reduce a written feature table to its principal components."""
    table = read_feature_table(spark, args.table, config)
    modelling.write_reduction(table, args.out, config).show(MAX_DISPLAY_ROWS)


def forecast(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Write a forecast for every listed pair, from a table of nodes, a saved model or a new fit."""
    if args.nodes:
        serving.write_forecast(
            _resolve_input_paths(args).read(spark), args.nodes, args.out, config
        )
    else:
        modelling.write_forecast(
            _resolve_input_paths(args).read(spark), args.out, config, args.model
        )


def explain_forecast(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Write what each feature contributes to each listed pair's forecast from a table of nodes."""
    summary = serving.write_contributions(
        _resolve_input_paths(args).read(spark), args.nodes, args.out, config
    )
    summary.orderBy("mean_absolute_contribution", ascending=False).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def dependence(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Write how the mean forecast from a table of nodes changes with each feature's value."""
    summary = serving.write_dependence(
        _resolve_input_paths(args).read(spark), args.nodes, args.out, config
    )
    summary.orderBy("spread", ascending=False).show(MAX_DISPLAY_ROWS, truncate=False)


def continue_fit(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Add trees to a table of nodes. Run again with the same output folder, it resumes."""
    table = materialize(read_feature_table(spark, args.table, config), "features")
    curve = serving.write_extended_model(
        table, args.nodes, args.out, config, args.pause_after
    )
    curve.show(config.boosting.max_rounds + 1)


def associations(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Write Kendall's tau of the raw sales' numbers, and Cramér's V of month, shop and item."""
    for table in profile.write_associations(
        read_table(spark, args.sales, schemas.SALES), args.out
    ):
        table.show()


def monotonicity(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Write whether each column of raw sales files rises or falls in file order."""
    if args.files:
        order = profile.order_of_lines(add_line_numbers(spark.read.text(args.files)))
    else:
        sales = read_table(spark, args.parquet, schemas.SALES)
        order = monotonicity_in_file_order(sales, SALES_NUMERIC_COLUMNS)
    write_parquet(order, files.join(args.out, profile.MONOTONICITY)).show()


def store_panel(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Store the panel of history in buckets by item."""
    sales = read_table(spark, args.sales, schemas.SALES)
    bucketed_panel.store_panel(sales, args.out, config, args.buckets)


def panel_lags(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Write the lags of target and item mean from a stored panel, without shuffling it."""
    pairs = (
        read_table(spark, args.score_pairs, schemas.SCORE_PAIRS)
        if args.score_pairs
        else None
    )
    lags = bucketed_panel.compute_lags_from_table(
        bucketed_panel.get_panel_table(spark, args.panel), pairs, config
    )
    write_parquet(lags, files.join(args.out, "lags"))


def store_features(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Store the feature table as Parquet, by month."""
    scoring_month.store_features(
        _resolve_input_paths(args).read(spark), args.out, config
    )


def refresh(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Replace only the scoring month of a stored feature table."""
    scoring_month.refresh_scoring_month(
        _resolve_input_paths(args).read(spark), args.out, config
    )


def merge(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Merge a delivery of sales into the stored panel, which the first delivery creates."""
    sales = read_table(spark, args.sales, schemas.SALES)
    deliveries.merge_delivery(sales, args.delivery_id, args.out, config)


def load(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Load raw CSV exports, and quarantine the lines that cannot be read."""
    if args.files:
        lines = add_line_numbers(spark.read.text(args.files))
    else:
        lines = read_table(spark, args.lines, schemas.CSV_LINES)
    ingest.ingest(lines, args.kind, args.out).groupBy("status").count().show()


def stream(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Bring a table up to date with the files that have arrived in a feed folder."""
    STREAMS[args.job](
        read_feed(spark, args.feed, args.files_per_batch), args.out, config
    )


def stream_clean(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Clean the files that have arrived in a feed folder, and append them to a table by month."""
    feed = read_feed(spark, args.feed, args.files_per_batch)
    intake.keep_clean_sales(
        feed, read_table(spark, args.items, schemas.ITEMS), args.out, config
    )


def query(spark: SparkSession, args: Arguments, config: Config) -> None:
    """Write the result of a ready-made query as Parquet. These use the default settings."""
    if config != DEFAULT_CONFIG:
        raise ValueError("Ready-made queries take no settings")
    result = all_queries()[args.name](spark, args.data)
    write_parquet(result, files.join(args.out, args.name)).show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands; each stores its function as ``action``."""
    parser = argparse.ArgumentParser(prog="panelforge")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        own = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        own.add_argument("--out", required=True, help="output folder")
        own.add_argument(
            "--config", type=Path, help="TOML file of settings to override"
        )
        own.set_defaults(action=action)
        return own

    explanations = (explain_forecast, dependence)
    for action in (
        run,
        features_from_csv,
        forecast,
        *explanations,
        store_features,
        refresh,
    ):
        own = command(action)
        own.add_argument(
            "--data", help="folder that holds the five inputs under their usual names"
        )
        for name, table in TABLE_NAMES.items():
            own.add_argument(
                f"--{name.replace('_', '-')}", help=f"path to use for {table}"
            )
        if action is not features_from_csv:
            own.add_argument(
                "--multi-line", action="store_true", help="CSV names may span lines"
            )
        if action is run:
            own.add_argument(
                "--stage", action="append", choices=stages.STAGES, help="default: all"
            )
            own.add_argument(
                "--force", action="store_true", help="redo finished stages"
            )
        if action is forecast:
            source = own.add_mutually_exclusive_group()
            source.add_argument(
                "--model", help="folder of a saved model; default: fit a new one"
            )
            source.add_argument("--nodes", help="a model as a table of nodes")
        if action in explanations:
            own.add_argument(
                "--nodes", required=True, help="a model as a table of nodes"
            )

    for action in (rank, explain, select, reduce, continue_fit):
        own = command(action)
        own.add_argument("--table", required=True, help="feature table, as headed CSV")
        if action is explain:
            own.add_argument("--model", required=True, help="folder of a saved model")
        if action is select:
            own.add_argument(
                "--by-information", type=int, metavar="N", help="keep N; fit nothing"
            )
        if action is continue_fit:
            own.add_argument("--nodes", required=True, help="the model to start from")
            own.add_argument(
                "--pause-after", type=int, metavar="ROUND", help="end this run there"
            )

    for action in (associations, store_panel):
        own = command(action)
        own.add_argument("--sales", required=True, help="the raw sales")
        if action is store_panel:
            own.add_argument(
                "--buckets", type=int, help="default: by the size of the panel"
            )

    own = command(panel_lags)
    own.add_argument("--panel", required=True, help="output folder of store-panel")
    own.add_argument("--score-pairs", help="pairs to add as the scoring month")

    source = command(monotonicity).add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="folder of headed CSV files")
    source.add_argument("--parquet", help="Parquet file or folder")

    own = command(merge)
    own.add_argument("--sales", required=True, help="the delivered sales")
    own.add_argument(
        "--delivery-id", required=True, help="a delivery is merged once per id"
    )

    own = command(load)
    own.add_argument("kind", choices=TABLE_NAMES)
    source = own.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="folder of headed CSV files")
    source.add_argument("--lines", help="table of file_name, line_no and line_text")

    for action in (stream, stream_clean):
        own = command(action)
        own.add_argument(
            "--feed", required=True, help="folder that Parquet files arrive in"
        )
        own.add_argument(
            "--files-per-batch", type=int, help="default: all that are waiting"
        )
        if action is stream:
            own.add_argument("job", choices=STREAMS)
        else:
            own.add_argument("--items", required=True, help="the item catalogue")

    own = command(query)
    own.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    own.add_argument("--data", required=True, help="folder that holds the tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelforge").setLevel(logging.INFO)
    config = (
        Config.from_toml(args.config.read_text(encoding="utf-8"))
        if args.config
        else DEFAULT_CONFIG
    )
    args.action(get_session(), args, config)
