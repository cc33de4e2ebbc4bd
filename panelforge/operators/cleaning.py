"""Outlier rules, the shop merge and price repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    isnull,
    lit,
    when,
)

from panelforge.columns import CELL_KEY, MONTH, PRICE, REVENUE, SHOP, UNITS
from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.functions.numeric import is_missing, nan_to_null
from panelforge.functions.text import replace_values
from panelforge.operators.distributions import count_values, quantiles
from panelforge.operators.joins import fits_broadcast, lookup_join
from panelforge.sources.scratch import materialize

KEPT = "kept"


def is_within_limits(config: Config = DEFAULT_CONFIG) -> Column:
    """True for a sales row worth keeping. Null fails, and so does NaN, which sorts above all."""
    price_in_range = col(PRICE).between(config.min_price, config.max_price)
    return price_in_range & (col(UNITS) <= config.max_daily_units)


def cleaning_outcome(config: Config = DEFAULT_CONFIG) -> Column:
    """The first cleaning rule that a sales row breaks, or ``kept``."""
    price, units = col(PRICE), col(UNITS)
    return (
        when(is_missing(price), "missing_price")
        .when(price < config.min_price, "negative_price")
        .when(price > config.max_price, "high_price")
        .when(is_missing(units), "missing_count")
        .when(units > config.max_daily_units, "high_count")
        .otherwise(KEPT)
    )


def remap_shop_ids(rows: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Give shops that are listed twice their current id. Rows that then coincide both stay."""
    return rows.withColumn(SHOP, replace_values(col(SHOP), config.shop_aliases))


def clean_daily_sales(sales: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Drop outliers, merge shops and add revenue. Returns and repeated rows stay."""
    kept = remap_shop_ids(sales.filter(is_within_limits(config)), config)
    return kept.withColumn(REVENUE, col(PRICE) * col(UNITS))


def audit_cleaning(sales: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Rows and units per month and cleaning outcome, and how many rows the shop merge touches."""
    counted = sales.groupBy(MONTH, cleaning_outcome(config).alias("outcome")).agg(
        count("*").alias("row_count"),
        coalesce(F.sum(nan_to_null(col(UNITS))), lit(0.0)).alias("units"),
        count_if(col(SHOP).isin(list(config.shop_aliases))).alias("old_shop_rows"),
    )
    month_rows = F.sum("row_count").over(Window.partitionBy(MONTH))
    return counted.withColumn("row_share", col("row_count") / month_rows)


def audit_shop_merge(sales: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """For each merged shop and month, the clean rows and the items under its old and its new id.

    ``shared_items`` were reported under both in that month, so their units add up in one panel row.
    Many of them suggest two different shops, or sales that are reported twice.
    """
    old_ids = list(config.shop_aliases)
    involved = sales.filter(col(SHOP).isin([*old_ids, *config.shop_aliases.values()]))
    old = col("old_id_rows")
    new = col("new_id_rows")
    return (
        clean_daily_sales(involved.withColumn("old", col(SHOP).isin(old_ids)), config)
        .groupBy(*CELL_KEY)
        .agg(
            count_if("old").alias("old_id_rows"),
            count_if(~col("old")).alias("new_id_rows"),
        )
        .groupBy(SHOP, MONTH)
        .agg(
            F.sum(old).alias("old_id_rows"),
            F.sum(new).alias("new_id_rows"),
            count("*").alias("active_items"),
            count_if((old > 0) & (new > 0)).alias("shared_items"),
        )
    )


def trim_at_percentile(
    sales: DataFrame, pct: int = 95, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Drop outliers, taking the highest price from the data's own exact percentile."""
    cutoff = quantiles(count_values(sales, [PRICE]), [pct]).first()["quantile_value"]
    limit = lit(cutoff).cast("double")
    price_in_range = col(PRICE).between(config.min_price, limit)
    kept = sales.filter(price_in_range & (col(UNITS) <= config.max_daily_units))
    return kept.withColumn("price_cutoff", limit)


def _replace_nans_with_null(sales: DataFrame) -> DataFrame:
    return sales.withColumns({name: nan_to_null(col(name)) for name in (PRICE, UNITS)})


def _has_valid_price() -> Column:
    return (col(PRICE) > 0) & ~isnan(PRICE)


def impute_from_donors(sales: DataFrame, donors: Column) -> DataFrame:
    """Replace every negative price with the mean positive price of the rows that ``donors`` picks.

    Without such rows the price becomes null. ``imputed`` marks the rows that were changed.
    """
    donor_price = sales.filter(donors & _has_valid_price()).agg(avg(PRICE)).scalar()
    imputed = coalesce(col(PRICE) < 0, lit(False))
    return _replace_nans_with_null(sales).withColumns(
        {PRICE: when(imputed, donor_price).otherwise(col(PRICE)), "imputed": imputed}
    )


def impute_by_cell(sales: DataFrame) -> DataFrame:
    """Replace each negative price with the mean positive price of its own month, shop and item.

    ``price_source`` is ``cell``, ``none`` where there was no such price, or ``given``. Only the few
    rows in need of repair are joined to their cell's price; all others pass straight through.
    """
    negative = col(PRICE) < 0
    broken = sales.filter(negative)
    broken_cells = materialize(broken.select(*CELL_KEY).distinct(), "broken-cells")
    donors = sales.filter(_has_valid_price())
    if fits_broadcast(broken_cells):
        donors = donors.join(broadcast(broken_cells), list(CELL_KEY), "left_semi")
    cell_prices = donors.groupBy(*CELL_KEY).agg(avg(PRICE).alias("_donor_price"))
    donor_prices = cell_prices.join(broken_cells, list(CELL_KEY), "left_semi")
    repaired = lookup_join(
        broken, materialize(donor_prices, "donor-prices"), CELL_KEY
    ).withColumns(
        {
            PRICE: col("_donor_price"),
            "price_source": when(isnull("_donor_price"), "none").otherwise("cell"),
        }
    )
    sound = sales.filter(~negative.eqNullSafe(True)).withColumn(
        "price_source", lit("given")
    )
    return _replace_nans_with_null(sound.unionByName(repaired.drop("_donor_price")))
