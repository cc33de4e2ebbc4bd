"""Every query with a reference SQL statement must return the same rows as that statement."""

from __future__ import annotations

import pytest

from panelforge.queries import (
    cleaning,
    ingestion,
    lags,
    models,
    panels,
    profiling,
    recency,
    streams,
    trends,
)
from tests.comparing import assert_same_rows, run_sql

SQL_BY_QUERY = {
    ingestion.ingest_sales_csv: ingestion.LOADED_SALES_SQL,
    ingestion.ingest_item_csv: ingestion.LOADED_ITEMS_SQL,
    ingestion.infer_csv_types: ingestion.INFERRED_TYPES_SQL,
    ingestion.unmatched_keys: ingestion.UNMATCHED_KEYS_SQL,
    ingestion.score_pair_coverage: ingestion.SCORE_PAIR_COVERAGE_SQL,
    cleaning.clean_sales: cleaning.CLEAN_SALES_SQL,
    cleaning.cleaning_audit: cleaning.CLEANING_AUDIT_SQL,
    cleaning.shop_merge_audit: cleaning.SHOP_MERGE_AUDIT_SQL,
    cleaning.impute_negative_prices: cleaning.IMPUTED_FROM_DONORS_SQL,
    cleaning.impute_prices_by_cell: cleaning.IMPUTED_BY_CELL_SQL,
    cleaning.trim_at_price_percentile: cleaning.TRIMMED_SALES_SQL,
    cleaning.shop_city_codes: cleaning.SHOP_CITY_CODES_SQL,
    cleaning.category_type_codes: cleaning.CATEGORY_TYPE_CODES_SQL,
    cleaning.encode_item_names: cleaning.ITEM_NAME_CODES_SQL,
    panels.monthly_sales: panels.MONTHLY_SALES_SQL,
    panels.monthly_activity: panels.MONTHLY_ACTIVITY_SQL,
    panels.monthly_panel: panels.MONTHLY_PANEL_SQL,
    panels.enriched_panel: panels.ENRICHED_PANEL_SQL,
    panels.ordered_panel: panels.ORDERED_PANEL_SQL,
    panels.merge_late_sales: panels.MERGED_PANEL_SQL,
    panels.customer_month_features: panels.CUSTOMER_MONTH_FEATURES_SQL,
    lags.item_mean_lags: lags.ITEM_MEAN_LAGS_SQL,
    lags.shop_mean_lags: lags.SHOP_MEAN_LAGS_SQL,
    lags.category_mean_lags: lags.CATEGORY_MEAN_LAGS_SQL,
    lags.shop_category_mean_lags: lags.SHOP_CATEGORY_MEAN_LAGS_SQL,
    lags.city_mean_lags: lags.CITY_MEAN_LAGS_SQL,
    lags.target_lags: lags.TARGET_LAGS_SQL,
    lags.bucketed_panel_lags: lags.TARGET_AND_ITEM_LAGS_SQL,
    lags.group_means: lags.GROUP_MEANS_SQL,
    trends.item_price_deltas: trends.ITEM_PRICE_DELTAS_SQL,
    trends.shop_revenue_deltas: trends.SHOP_REVENUE_DELTAS_SQL,
    trends.price_trend: trends.PRICE_TREND_SQL,
    trends.revenue_trend: trends.REVENUE_TREND_SQL,
    trends.past_only_trends: trends.PAST_ONLY_TRENDS_SQL,
    recency.pair_last_sale_gap: recency.PAIR_LAST_SALE_GAP_SQL,
    recency.item_last_sale_gap: recency.ITEM_LAST_SALE_GAP_SQL,
    recency.first_appearance_ages: recency.FIRST_APPEARANCE_AGES_SQL,
    recency.true_sale_recency: recency.TRUE_SALE_RECENCY_SQL,
    profiling.profile_sales_report: profiling.COLUMN_SUMMARY_SQL,
    profiling.profile_date_columns: profiling.DATE_PROFILE_SQL,
    profiling.profile_overview: profiling.INPUT_OVERVIEW_SQL,
    profiling.profile_quantiles: profiling.QUANTILES_SQL,
    profiling.profile_top_values: profiling.TOP_VALUES_SQL,
    profiling.profile_extreme_values: profiling.EXTREME_VALUES_SQL,
    profiling.profile_missing_patterns: profiling.MISSING_PATTERNS_SQL,
    profiling.profile_histograms: profiling.HISTOGRAMS_SQL,
    profiling.profile_correlations: profiling.SALES_CORRELATIONS_SQL,
    profiling.profile_kendall_tau: profiling.KENDALL_TAU_SQL,
    profiling.profile_categorical_associations: profiling.CATEGORICAL_ASSOCIATIONS_SQL,
    profiling.profile_monotonicity: profiling.MONOTONICITY_SQL,
    profiling.duplicate_sales_rows: profiling.DUPLICATE_SALES_SQL,
    models.split_model_matrices: models.MODEL_MATRICES_SQL,
    models.feature_correlations: models.FEATURE_CORRELATIONS_SQL,
    models.feature_drift: models.FEATURE_DRIFT_SQL,
    models.baseline_rmse: models.BASELINE_ERRORS_SQL,
    models.screen_lag_candidates: models.LAG_CANDIDATES_SQL,
    models.select_features_by_information: models.INFORMATION_ORDER_SQL,
    streams.stream_clean_sales: streams.CATEGORISED_SALES_SQL,
    streams.stream_monthly_sales: streams.MONTHLY_TARGETS_SQL,
    streams.stream_price_deltas: streams.LATEST_PRICE_DELTAS_SQL,
    streams.stream_pair_recency: streams.PAIR_RECENCY_SQL,
    streams.stream_arrival_profile: streams.ARRIVAL_PROFILE_SQL,
}


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def assert_query_matches_sql(spark, query, data_dir):
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))


@parametrize_queries(*SQL_BY_QUERY)
def test_query_matches_sql_on_edge_case_tables(spark, query, awkward_dir):
    assert_query_matches_sql(spark, query, awkward_dir)
