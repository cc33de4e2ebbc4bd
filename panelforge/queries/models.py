"""Queries for training gradient-boosted trees and evaluating the models and their features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.columns import ITEM, SHOP, TARGET
from panelforge.model import evaluation, importance
from panelforge.model.boosting import fit_with_early_stopping
from panelforge.model.drift import compute_mean_shifts
from panelforge.model.matrices import (
    cast_to_doubles,
    build_labelled_dataset,
    split_by_month,
)
from panelforge.model.repurchase import predict_repurchase_propensities
from panelforge.model.screening import screen_lags
from panelforge.model.trees import PREDICTION
from panelforge.operators.correlations import correlation_table
from panelforge.operators.features import build_feature_schema
from panelforge.plans import feature_table, modelling
from panelforge.queries.features import FEATURE_TABLE_SQL
from panelforge.queries.loading import load_features, load_panel
from panelforge.queries.shared_sql import GRAIN_KEYS, MEANS_CTE, earlier_rows
from panelforge.sources import files
from panelforge.sources.inputs import InputPaths
from panelforge.sources.scratch import materialize, create_scratch_folder, scratch_scope
from panelforge.sources.tables import load_table

_COLUMNS = build_feature_schema().names
_FEATURES = [name for name in _COLUMNS if name != TARGET]


def _double_array_sql(columns: list[str]) -> str:
    return "[" + ", ".join(f"coalesce({name}, -1)::DOUBLE" for name in columns) + "]"


def _stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(load_features(spark, data_dir), "features")


def split_model_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled feature vectors, split by month into training, validation and test sets."""
    return build_labelled_dataset(load_features(spark, data_dir))


MODEL_MATRICES_SQL = f"""
SELECT CASE date_block_num WHEN 34 THEN 'test' WHEN 33 THEN 'valid' ELSE 'train' END AS split_name,
       date_block_num, shop_id, item_id, if(date_block_num < 34, item_cnt_month, NULL) AS label,
       {_double_array_sql(_FEATURES)} AS features
FROM ({FEATURE_TABLE_SQL})
"""


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, train on the stored copy, and rank features by split count."""
    output_dir = create_scratch_folder(spark, "ranking")
    feature_table.write_feature_table(InputPaths(data_dir).read(spark), output_dir)
    return modelling.write_ranking(
        spark, files.join(output_dir, feature_table.TABLE), output_dir
    )


@scratch_scope()
def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation RMSE per tree, stopping after ten without improvement."""
    return fit_with_early_stopping(_stored_features(spark, data_dir)).curve()


def validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model's prediction and the actual target for each validation row."""
    features_df = _stored_features(spark, data_dir)
    model = fit_with_early_stopping(features_df).best_model()
    return model.predict(split_by_month(features_df).valid).select(
        SHOP, ITEM, TARGET, PREDICTION
    )


def validation_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error by shop, category and item age, to help find feature gaps."""
    return evaluation.errors_by_segment(_stored_features(spark, data_dir))


def export_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fitted trees as a node table that can reproduce predictions and the ranking."""
    features_df = _stored_features(spark, data_dir)
    model = fit_with_early_stopping(features_df).full_model()
    return modelling.write_nodes(
        model, features_df, create_scratch_folder(spark, "model")
    )


def repurchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's repurchase probability for every month after their first order."""
    orders = load_table(spark, data_dir, "orders")
    return predict_repurchase_propensities(orders, "o_custkey", "o_orderdate")


def forecast_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's units for each scoring pair, using a saved and reloaded model."""
    inputs = InputPaths(data_dir).read(spark)
    return modelling.write_forecast(inputs, create_scratch_folder(spark, "forecast"))


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by gain, the reduction in training error from their splits."""
    fit_result = fit_with_early_stopping(_stored_features(spark, data_dir))
    return importance.gain_shares(spark, fit_result.full_model())


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the increase in validation error when each feature is permuted in turn."""
    features_df = _stored_features(spark, data_dir)
    model = fit_with_early_stopping(features_df).best_model()
    return importance.shuffled_errors(model, split_by_month(features_df).valid)


@scratch_scope()
def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model against the training mean on each of the last three historical months."""
    return evaluation.backtest(_stored_features(spark, data_dir))


@scratch_scope()
def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 32, 16, 8 and 4 features, and write the table with the best-performing subset."""
    features_df = _stored_features(spark, data_dir)
    return modelling.write_selection(
        features_df, create_scratch_folder(spark, "selection")
    )


@scratch_scope()
def select_features_by_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mutual information (mRMR), and write the table with the top 16."""
    features_df = _stored_features(spark, data_dir)
    return modelling.write_information_selection(
        features_df, create_scratch_folder(spark, "selection")
    )


INFORMATION_ORDER_SQL = f"""
WITH RECURSIVE train AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM ({FEATURE_TABLE_SQL}) WHERE date_block_num <= 32
),
binned AS (
    SELECT id, name, if(name = '{TARGET}', x,
               32 * (rank() OVER (PARTITION BY name ORDER BY round(x, 9)) - 1) // n) AS bin, n
    FROM (SELECT id, unnest({_COLUMNS}) AS name, unnest({_double_array_sql(_COLUMNS)}) AS x FROM train),
         (SELECT count(*) AS n FROM train)
),
shares AS (SELECT name, bin, count(*) / any_value(n) AS p FROM binned GROUP BY ALL),
joint AS (
    SELECT a.name, a.bin, b.name AS other, b.bin AS other_bin, count(*) / any_value(a.n) AS p
    FROM binned a JOIN binned b USING (id) GROUP BY ALL
),
information AS MATERIALIZED (
    SELECT joint.name, other, sum(joint.p * ln(joint.p / a.p / b.p)) AS nats
    FROM joint JOIN shares a USING (name, bin) JOIN shares b ON (b.name, b.bin) = (other, other_bin)
    WHERE joint.name <> '{TARGET}' GROUP BY ALL HAVING max(joint.bin) > 0
),
picks(picked, relevance, redundancy) AS (
    SELECT []::VARCHAR[], 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT list_append(picked, name), relevance, redundancy
    FROM (
        SELECT picked, name, sum(nats) FILTER (other = '{TARGET}') AS relevance,
               coalesce(avg(nats) FILTER (list_contains(picked, other)), 0) AS redundancy
        FROM (SELECT picked FROM picks), information WHERE NOT list_contains(picked, name)
        GROUP BY picked, name
        QUALIFY relevance - redundancy >= max(relevance - redundancy) OVER () - 1e-9
    )
    QUALIFY name = min(name) OVER ()
)
SELECT picked[-1] AS feature, len(picked)::INT AS pick_no, relevance, redundancy,
       pick_no <= 16 AS chosen
FROM picks WHERE pick_no > 0
"""


@scratch_scope()
def reduce_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the principal components explaining 95% of the variance and write the reduced table."""
    features_df = _stored_features(spark, data_dir)
    return modelling.write_reduction(
        features_df, create_scratch_folder(spark, "reduction")
    )


@scratch_scope()
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of the feature table's columns over the training months."""
    train_df = split_by_month(load_features(spark, data_dir)).train
    return correlation_table(train_df.select(cast_to_doubles(_COLUMNS)))


FEATURE_CORRELATIONS_SQL = f"""
WITH vectors AS (
    SELECT {_double_array_sql(_COLUMNS)} AS v FROM ({FEATURE_TABLE_SQL}) WHERE date_block_num <= 32
),
pairs AS (SELECT i, j FROM range(1, 34) a(i) JOIN range(1, 34) b(j) ON i < j)
SELECT {_COLUMNS}[i] AS column_a, {_COLUMNS}[j] AS column_b,
       if(min(v[i]) < max(v[i]) AND min(v[j]) < max(v[j]), corr(v[i], v[j]), NULL) AS pearson
FROM pairs LEFT JOIN vectors ON true GROUP BY i, j
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's mean shift from training to the validation and scoring months."""
    return compute_mean_shifts(load_features(spark, data_dir))


FEATURE_DRIFT_SQL = f"""
WITH cells AS (
    SELECT split_name, unnest({_FEATURES}) AS feature, unnest(features) AS x
    FROM ({MODEL_MATRICES_SQL})
),
means AS (
    SELECT feature, avg(x) FILTER (split_name = 'train') AS train_mean,
           avg(x) FILTER (split_name = 'valid') AS valid_mean,
           avg(x) FILTER (split_name = 'test') AS test_mean,
           nullif(stddev_pop(x) FILTER (split_name = 'train'), 0) AS spread
    FROM cells GROUP BY feature
)
SELECT * EXCLUDE (spread), (valid_mean - train_mean) / spread AS valid_shift,
       (test_mean - train_mean) / spread AS test_shift
FROM means
"""


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly RMSE of four naive baselines that the model should outperform."""
    return evaluation.baseline_errors(load_panel(spark, data_dir))


BASELINE_ERRORS_SQL = f"""
WITH {MEANS_CTE},
training AS (
    SELECT m.date_block_num, avg(h.item_cnt_month) AS mean
    FROM (SELECT DISTINCT date_block_num FROM history) m
    JOIN history h ON h.date_block_num BETWEEN 12 AND m.date_block_num - 1 GROUP BY ALL
),
guesses AS (
    SELECT p.date_block_num, p.item_cnt_month,
           unnest(['zero', 'training_mean', 'pair_last_month', 'item_last_month']) AS baseline,
           unnest([0, training.mean, lag_1.item_cnt_month, lag_1.item_mean]) AS guess
    {earlier_rows("means", [1])}
    LEFT JOIN training ON training.date_block_num = p.date_block_num
    WHERE p.date_block_num BETWEEN 13 AND 33
)
SELECT date_block_num, baseline, count(*) AS cell_count,
       sqrt(avg((item_cnt_month - coalesce(guess, 0)) ** 2)) AS rmse
FROM guesses GROUP BY ALL
"""


def screen_lag_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each grain's mean at lags of 1 to 12 months by its correlation with the target."""
    return screen_lags(load_panel(spark, data_dir, "shops", "items", "categories"))


LAG_CANDIDATES_SQL = f"""
WITH {MEANS_CTE},
lags AS (SELECT k::INT AS lag_months FROM range(1, 13) t(k)),
candidates AS (
    SELECT lag_months, p.item_cnt_month AS y, unnest({list(GRAIN_KEYS)}) AS grain,
           unnest([{", ".join(f"earlier.{grain}_mean" for grain in GRAIN_KEYS)}]) AS found
    FROM (FROM means, lags WHERE date_block_num BETWEEN 12 AND 32) p
    LEFT JOIN means earlier ON earlier.date_block_num = p.date_block_num - lag_months
        AND earlier.shop_id = p.shop_id AND earlier.item_id = p.item_id
)
SELECT grain, lag_months, count(y) - count(found) AS missing_rows,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson
FROM (SELECT lag_months, unnest({list(GRAIN_KEYS)}) AS grain FROM lags)
LEFT JOIN (SELECT *, coalesce(found, 0) AS x FROM candidates) USING (grain, lag_months)
GROUP BY grain, lag_months
"""
