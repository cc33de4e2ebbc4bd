"""Exact and approximate data profiling queries for the raw inputs."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelforge.columns import CELL_KEY, PRICE, SALES_NUMERIC_COLUMNS, UNITS
from panelforge.operators import distributions, sketches
from panelforge.operators.cleaning import clean_daily_sales
from panelforge.operators.concordance import COUNTS, kendall_tau
from panelforge.operators.contingency import JointCounts, categorical_associations
from panelforge.operators.correlations import pairwise_correlations
from panelforge.operators.overview import duplicate_rows, missing_patterns, overview
from panelforge.plans.profile import order_of_lines, write_date_profile, write_profile
from panelforge.queries.ingestion import LOADED_SALES_SQL
from panelforge.session import run_in_parallel
from panelforge.sources import schemas
from panelforge.sources.inputs import TABLE_NAMES
from panelforge.sources.scratch import create_scratch_folder
from panelforge.sources.tables import load_table, locate_table, read_table

_UNPIVOTED_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS x,
               {name if name.endswith("_id") else 0} AS id
        FROM daily_sales"""
    for name in SALES_NUMERIC_COLUMNS
)
_VALUES_CTE = f"""
names AS (SELECT unnest({list(SALES_NUMERIC_COLUMNS)}) AS column_name),
numbers AS ({_UNPIVOTED_VALUES_SQL}),
present AS (FROM numbers WHERE x IS NOT NULL)"""

_SALES_WITHOUT_NANS_SQL = """
SELECT * REPLACE (nullif(item_price, 'NaN'::DOUBLE) AS item_price,
                  nullif(item_cnt_day, 'NaN'::DOUBLE) AS item_cnt_day)
FROM daily_sales"""


def _load_value_counts(spark: SparkSession, data_dir: str) -> distributions.ValueCounts:
    return distributions.count_values(
        load_table(spark, data_dir, "daily_sales"), SALES_NUMERIC_COLUMNS
    )


def profile_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full raw sales profile and return summary statistics for each numeric column."""
    sales_path = locate_table(spark, data_dir, "daily_sales")
    return write_profile(spark, sales_path, create_scratch_folder(spark, "profile"))


COLUMN_SUMMARY_SQL = f"""
WITH {_VALUES_CTE}
SELECT column_name, count(x) AS value_count,
       (SELECT count(*) FROM daily_sales) - count(x) AS missing_count,
       count(DISTINCT (x, id)) FILTER (x IS NOT NULL) AS distinct_count,
       count(*) FILTER (x = 0) AS zero_count, count(*) FILTER (x < 0) AS negative_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
       stddev_samp(x) AS stddev_value,
       if(min(x) < max(x), skewness(x), NULL) AS skew_value,
       if(min(x) < max(x), kurtosis(x), NULL) AS excess_kurtosis
FROM names LEFT JOIN present USING (column_name) GROUP BY column_name
"""


def profile_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw sales date columns: range, gaps, most frequent days and month mismatches."""
    sales_path = locate_table(spark, data_dir, "daily_sales")
    return write_date_profile(
        spark, sales_path, create_scratch_folder(spark, "profile")
    )


DATE_PROFILE_SQL = " UNION ALL ".join(f"""(
    WITH busiest AS (
        SELECT {name}::DATE AS day, count(*) AS n FROM daily_sales WHERE {name} IS NOT NULL
        GROUP BY ALL ORDER BY n DESC, day LIMIT 10
    )
    SELECT '{name}' AS column_name, count(x) AS value_count, count(*) - count(x) AS missing_count,
           count(DISTINCT x) AS distinct_count, min(x) AS min_value, max(x) AS max_value,
           coalesce(max(x)::DATE - min(x)::DATE + 1, 0) - count(DISTINCT x::DATE) AS empty_days,
           (SELECT coalesce(list(day::VARCHAR ORDER BY n DESC, day), []) FROM busiest) AS top_days,
           (SELECT coalesce(list(n ORDER BY n DESC), []) FROM busiest) AS top_day_rows,
           count(*) FILTER (date_trunc('month', x) <> DATE '2021-01-01' + to_months(date_block_num))
               AS other_month_rows
    FROM (SELECT date_block_num, {name}::TIMESTAMP AS x FROM daily_sales)
    )""" for name in schemas.SALES_DATES.names)


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, missing values and duplicate rows in each of the five raw inputs."""
    table_names = list(TABLE_NAMES.values())
    paths = [locate_table(spark, data_dir, name) for name in table_names]
    tables = run_in_parallel(spark, lambda path: read_table(spark, path), paths)
    return overview(dict(zip(table_names, tables)))


INPUT_OVERVIEW_SQL = " UNION ALL ".join(
    f"""(
    WITH raw AS ({_SALES_WITHOUT_NANS_SQL if name == "daily_sales" else f"FROM {name}"})
    SELECT '{name}' AS table_name, count(*) AS row_count, {len(schema)} AS column_count,
           {" + ".join(f"count(*) - count({column})" for column in schema.names)} AS missing_cells,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS duplicate_rows
    FROM raw)"""
    for name, schema in {
        "daily_sales": schemas.DATED_SALES,
        "score_pairs": schemas.SCORE_PAIRS,
        "shops": schemas.SHOPS,
        "catalog_items": schemas.ITEMS,
        "item_categories": schemas.CATEGORIES,
    }.items()
)


def profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quantiles of the raw sales columns, including those used for outlier limits."""
    return distributions.quantiles(_load_value_counts(spark, data_dir))


QUANTILES_SQL = f"WITH {_VALUES_CTE} " + " UNION ALL ".join(
    f"""SELECT column_name, {pct} AS pct, quantile_cont(x, {pct / 100}) AS quantile_value
        FROM names LEFT JOIN present USING (column_name) GROUP BY column_name"""
    for pct in (5, 25, 50, 75, 95)
)


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each raw sales column."""
    return distributions.top_values(_load_value_counts(spark, data_dir))


TOP_VALUES_SQL = f"""
WITH {_VALUES_CTE}
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x, id)::INT
           AS frequency_rank,
       x AS column_value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share
FROM present GROUP BY column_name, x, id QUALIFY frequency_rank <= 10
"""


def profile_extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lowest and five highest values of each raw sales column, to spot outliers."""
    return distributions.extreme_values(_load_value_counts(spark, data_dir))


EXTREME_VALUES_SQL = f"WITH {_VALUES_CTE} " + " UNION ALL ".join(
    f"""
    SELECT column_name, '{extreme}' AS extreme,
           row_number() OVER (PARTITION BY column_name ORDER BY x {order}, id {order})::INT
               AS extreme_rank,
           x AS column_value, count(*) AS row_count
    FROM present GROUP BY column_name, x, id QUALIFY extreme_rank <= 5"""
    for extreme, order in (("lowest", "ASC"), ("highest", "DESC"))
)


def profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw sales rows for each combination of columns with missing values."""
    return missing_patterns(
        load_table(spark, data_dir, "daily_sales", schemas.DATED_SALES)
    )


_MISSING_COLUMN_NAMES_SQL = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in schemas.DATED_SALES.names
)
MISSING_PATTERNS_SQL = f"""
SELECT concat_ws(',', {_MISSING_COLUMN_NAMES_SQL}) AS missing_columns, count(*) AS row_count
FROM ({_SALES_WITHOUT_NANS_SQL}) GROUP BY ALL
"""


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram with ten equal-width bins for each raw sales column."""
    return distributions.histograms(_load_value_counts(spark, data_dir))


HISTOGRAMS_SQL = f"""
WITH {_VALUES_CTE},
ranges AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM present GROUP BY ALL),
bins AS (SELECT *, unnest(range(if(lo < hi, 10, 1)))::INT AS bin_no FROM ranges),
binned AS (
    SELECT column_name, x, if(lo < hi, least(floor(10 * (x - lo) / (hi - lo)), 9), 0) AS bin_no
    FROM present JOIN ranges USING (column_name)
)
SELECT column_name, bins.bin_no, lo + bins.bin_no * (hi - lo) / 10 AS bin_low,
       lo + (bins.bin_no + 1) * (hi - lo) / 10 AS bin_high, count(x) AS row_count
FROM bins LEFT JOIN binned USING (column_name, bin_no) GROUP BY ALL
"""


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson and Spearman correlations for each pair of raw sales columns."""
    sales = load_table(spark, data_dir, "daily_sales")
    value_counts = distributions.count_values(sales, SALES_NUMERIC_COLUMNS, paired=True)
    return pairwise_correlations(sales, value_counts)


SALES_CORRELATIONS_SQL = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS row_count,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
           if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
    FROM (
        SELECT {a} AS x, {b} AS y,
               rank() OVER (ORDER BY {a}) + count(*) OVER (PARTITION BY {a}) / 2 AS x_rank,
               rank() OVER (ORDER BY {b}) + count(*) OVER (PARTITION BY {b}) / 2 AS y_rank
        FROM daily_sales WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)
    )""" for a, b in combinations(SALES_NUMERIC_COLUMNS, 2))


def profile_kendall_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Kendall's tau-b and its underlying counts for each pair of raw sales columns.

    Counts that overflow a 64-bit integer are returned as null; tau is unaffected.
    """
    tau_df = kendall_tau(
        JointCounts.of(
            load_table(spark, data_dir, "daily_sales"), SALES_NUMERIC_COLUMNS
        )
    )
    return tau_df.withColumns({name: col(name).try_cast("long") for name in COUNTS})


# Each pair of rows with different y is counted once, at the highest bit where their ranks differ.
KENDALL_TAU_SQL = " UNION ALL ".join(f"""(
    WITH points AS (
        SELECT {a} AS x, dense_rank() OVER (ORDER BY {b}) AS y FROM daily_sales
        WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)
    ),
    others AS (
        SELECT high, count(*) FILTER (NOT high) OVER (
                   PARTITION BY bit, y >> (bit + 1) ORDER BY x, high DESC) AS lower_left,
               count(*) FILTER (NOT high) OVER (
                   PARTITION BY bit, y >> (bit + 1) ORDER BY x DESC, high DESC) AS lower_right
        FROM (SELECT *, (y >> bit) % 2 = 1 AS high FROM points, range(40) t(bit)
              WHERE (SELECT max(y) FROM points) >> bit > 0)
    ),
    ties AS (
        SELECT count(*) OVER (PARTITION BY x) - 1 AS in_x,
               count(*) OVER (PARTITION BY y) - 1 AS in_y
        FROM points
    )
    SELECT '{a}' AS column_a, '{b}' AS column_b, row_count, concordant, discordant, tied_a, tied_b,
           (concordant - discordant) / nullif(sqrt((pairs - tied_a) * (pairs - tied_b)), 0) AS tau_b
    FROM (SELECT coalesce(sum(lower_left), 0)::BIGINT AS concordant,
                 coalesce(sum(lower_right), 0)::BIGINT AS discordant FROM others WHERE high),
         (SELECT count(*) AS row_count, count(*) * (count(*) - 1) / 2 AS pairs,
                 coalesce(sum(in_x) // 2, 0)::BIGINT AS tied_a,
                 coalesce(sum(in_y) // 2, 0)::BIGINT AS tied_b FROM ties)
    )""" for a, b in combinations(SALES_NUMERIC_COLUMNS, 2))


def profile_categorical_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chi-square and Cramer's V between the raw sales month, shop and item columns."""
    sales = load_table(spark, data_dir, "daily_sales")
    return categorical_associations(JointCounts.of(sales, CELL_KEY))


CATEGORICAL_ASSOCIATIONS_SQL = " UNION ALL ".join(f"""(
    WITH dense AS (
        SELECT {a}, {b}, coalesce(seen, 0) AS observed,
               rows_a * rows_b / sum(seen) OVER () AS expected
        FROM (SELECT {a}, count(*) AS rows_a FROM daily_sales GROUP BY ALL)
        JOIN (SELECT {b}, count(*) AS rows_b FROM daily_sales GROUP BY ALL) ON true
        LEFT JOIN (SELECT {a}, {b}, count(*) AS seen FROM daily_sales GROUP BY ALL) USING ({a}, {b})
    )
    SELECT '{a}' AS column_a, '{b}' AS column_b, n AS row_count, r AS levels_a, k AS levels_b,
           chi_square, sqrt(chi_square / nullif(n * (least(r, k) - 1), 0)) AS cramers_v,
           if(least(r, k) > 1 AND greatest(r, k) < n,
              sqrt(greatest(chi_square / n - (r - 1) * (k - 1) / (n - 1), 0) * (n - 1)
                   / least((r - 1) * (n - r), (k - 1) * (n - k))), NULL) AS corrected_v
    FROM (SELECT coalesce(sum(observed), 0)::BIGINT AS n, count(DISTINCT {a}) AS r,
                 count(DISTINCT {b}) AS k,
                 coalesce(sum((observed - expected) ** 2 / expected), 0) AS chi_square FROM dense)
    )""" for a, b in combinations(CELL_KEY, 2))


def profile_monotonicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sales column's monotonicity in file order, with increase/decrease counts."""
    return order_of_lines(load_table(spark, data_dir, "sales_csv_lines"))


MONOTONICITY_SQL = f"WITH loaded AS MATERIALIZED ({LOADED_SALES_SQL}) " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS value_count, count(*) FILTER (x > before) AS rises,
           count(*) FILTER (x < before) AS falls, count(*) FILTER (x = before) AS repeats,
           CASE WHEN value_count < 2 THEN NULL WHEN rises > 0 AND falls > 0 THEN 'none'
                WHEN rises > 0 THEN if(repeats = 0, 'strictly_', '') || 'increasing'
                WHEN falls > 0 THEN if(repeats = 0, 'strictly_', '') || 'decreasing'
                ELSE 'constant' END AS monotonicity
    FROM (SELECT {name} AS x, lag({name}) OVER (ORDER BY file_name, line_no) AS before
          FROM loaded WHERE {name} IS NOT NULL)""" for name in SALES_NUMERIC_COLUMNS
)


def duplicate_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw sales rows. Every copy counts towards the target."""
    return duplicate_rows(
        load_table(spark, data_dir, "daily_sales", schemas.DATED_SALES)
    )


DUPLICATE_SALES_SQL = f"""
SELECT *, count(*) AS copies FROM ({_SALES_WITHOUT_NANS_SQL}) GROUP BY ALL HAVING copies > 1
"""


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and unit quantiles per month and overall, to check the outlier limits."""
    sales = load_table(spark, data_dir, "daily_sales")
    return sketches.approximate_quantiles(sales, [PRICE, UNITS])


def approx_grid_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's panel size, for sizing a cluster before building the panel."""
    return sketches.approximate_grid(
        clean_daily_sales(load_table(spark, data_dir, "daily_sales"))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with at least 1% frequency in a raw sales column, such as hot items and shops."""
    return sketches.frequent_values(
        load_table(spark, data_dir, "daily_sales"), SALES_NUMERIC_COLUMNS
    )
