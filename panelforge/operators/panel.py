"""The month-shop-item panel, kept in factorized form until its rows are needed.

Within a month the panel is the cross join of active shops and active items, and most pairs have no
sales. A pair therefore has a row in a month if and only if its shop and its item both do, and
nearly every feature depends on just one of the two. Features are computed on the two small axes and
on the cells with sales. The full rows are generated last and passed downstream without being
shuffled, sorted or cached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    count,
    grouping,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from panelforge import limits
from panelforge.columns import (
    CELL_KEY,
    CODE_COLUMNS,
    CODE_COLUMNS_BY_KEY,
    ITEM,
    MONTH,
    NET_UNITS,
    SCORE_ID,
    SHOP,
    TARGET,
)
from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.functions.month_sets import MonthSet, collect_lags
from panelforge.operators.cleaning import clean_daily_sales, remap_shop_ids
from panelforge.operators.dimensions import join_dimension_codes
from panelforge.operators.grid import ITEM_KEY, ITEM_PARTITION, Grid
from panelforge.operators.joins import salted_join
from panelforge.operators.lags import lag_column_name
from panelforge.operators.monthly import (
    UNIT_MEASURES,
    is_history_month,
    compute_monthly_totals,
    target_from_net_units,
)
from panelforge.sources.scratch import materialize

# Sentinel score id for rows that come from sales history.
HISTORY_SCORE_ID = -1

# Columns holding the minimum score id and the scoring row count of a pair, an item or a shop.
FIRST_SCORE_ID = "first_score_id"
LISTING_COUNT = "listings"

# Above this many features, copying wide rows between joins dominates the runtime.
WIDE_ROW_FEATURES = 16


class Lookup(NamedTuple):
    """A table with one row per key, to be left-joined to the panel's rows.

    ``skewed`` means that the join needs a shuffle and a single key may match many panel rows.
    """

    table: DataFrame
    keys: Sequence[str]
    skewed: bool = False

    def lagged(self, lag: int, columns: Sequence[str]) -> Lookup:
        """Return a lookup that provides the values of ``columns`` from ``lag`` months earlier."""
        lag_exprs = [
            f"{column} AS {lag_column_name(column, lag)}" for column in columns
        ]
        other_keys = [key for key in self.keys if key != MONTH]
        shifted_df = self.table.selectExpr(
            f"{MONTH} + {lag} AS {MONTH}", *other_keys, *lag_exprs
        )
        return self._replace(table=shifted_df)


def join_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left-join each lookup to ``df``, leaving the lookup's columns null for unmatched keys."""
    joined_df = df
    for lookup_df, keys, skewed in lookups:
        if skewed:
            joined_df = salted_join(joined_df, lookup_df, keys, "left", key_source=df)
        else:
            joined_df = joined_df.join(lookup_df, list(keys), "left")
    return joined_df


@dataclass(frozen=True)
class Panel:
    """An immutable description of the panel; feature functions return an extended copy.

    Attributes:
        cells: the (month, shop, item) combinations that have sales or are in the scoring set.
        score_rows: the scoring set, if any, with one row per id.
        has_hot_listing: whether any item has more scoring rows than the per-task row limit.
        totals: for shops and for items, the cells summed per month and entity.
        axes: ``totals`` plus the columns added by feature functions.
        lookups: sparse or small tables whose values depend on both the shop and the item.
        features: the output columns, as expressions over both axes and the lookups.
    """

    config: Config
    grid: Grid
    cells: DataFrame
    score_rows: DataFrame | None
    has_hot_listing: bool
    totals: Mapping[str, DataFrame]
    axes: Mapping[str, DataFrame]
    lookups: tuple[Lookup, ...] = ()
    features: Mapping[str, Column] = field(default_factory=dict)

    def sold_cells(self) -> DataFrame:
        """Return the historical cells with a positive target."""
        return self.cells.filter(is_history_month(self.config) & (col(NET_UNITS) > 0))

    def with_axis(self, entity: str, axis_df: DataFrame) -> Panel:
        """Replace an axis with one that has the same rows and additional columns."""
        return replace(self, axes={**self.axes, entity: axis_df})

    def with_lookups(self, *lookups: Lookup) -> Panel:
        """Add lookups whose columns can be referenced by feature expressions."""
        return replace(self, lookups=(*self.lookups, *lookups))

    def with_features(self, features: Mapping[str, Column]) -> Panel:
        """Add output columns."""
        return replace(self, features={**self.features, **features})

    def item_lookup(self, df: DataFrame, keys: Sequence[str], *columns: str) -> Lookup:
        """Build a lookup keyed by item and ``keys`` from a table derived from ``grid.by_item``."""
        keys = [*ITEM_KEY, *keys]
        return Lookup(self.grid.item_side(df.select(*keys, *columns)), keys)

    def earlier_rows(self) -> MonthSet:
        """Return the lags at which a row's shop-item pair exists, for use in feature expressions."""
        shop_lags, item_lags = (
            MonthSet.of(f"{entity}_lags", self._all_lags) for entity in (SHOP, ITEM)
        )
        return shop_lags & item_lags

    def rows(self) -> DataFrame:
        """Expand the panel into a DataFrame of key, code and feature columns."""
        if self.has_hot_listing:
            # Expand each distinct scoring pair once, then replicate it for each of its score ids.
            expanded_df = self._expand(
                self.cells.dropna(subset=LISTING_COUNT).select(*CELL_KEY)
            )
            is_history = is_history_month(self.config)
            scoring_df = salted_join(
                self.score_rows, expanded_df.filter(~is_history), CELL_KEY, "inner"
            )
            panel_df = expanded_df.filter(is_history).unionByName(
                scoring_df, allowMissingColumns=True
            )
        else:
            panel_df = self._expand(self.score_rows)
        score_id = coalesce(SCORE_ID, lit(HISTORY_SCORE_ID))
        code_columns = [name for name in CODE_COLUMNS if name in self.cells.columns]
        feature_columns = [expr.alias(name) for name, expr in self.features.items()]
        return panel_df.select(
            *CELL_KEY, score_id.alias(SCORE_ID), *code_columns, *feature_columns
        )

    @property
    def _all_lags(self) -> range:
        return range(1, self.config.score_month + 1)

    def _expand(self, scoring_df: DataFrame | None) -> DataFrame:
        shops = self._finished_axis(SHOP)
        items = self._finished_axis(ITEM)
        if len(self.features) <= WIDE_ROW_FEATURES or not self.grid.few_shops:
            return join_lookups(self._combine(shops, items, scoring_df), self.lookups)

        # Join the sparse lookups while the rows hold only keys, then add the wide axis columns.
        shop_keys = [
            name for name in (MONTH, SHOP, *CODE_COLUMNS) if name in shops.columns
        ]
        keys_df = self._combine(
            shops.select(shop_keys), _cluster_keys_by_category(items), scoring_df
        )
        lookups = [
            *[lookup for lookup in self.lookups if ITEM in lookup.keys],
            Lookup(self.grid.item_side(items), [MONTH, *ITEM_KEY]),
            Lookup(self.grid.shop_side(shops.drop(*CODE_COLUMNS)), [MONTH, SHOP]),
            *[lookup for lookup in self.lookups if ITEM not in lookup.keys],
        ]
        # The coalesce moves no data but ends the whole-stage codegen stage: fusing the joins and
        # features would generate a method too large for the JVM to JIT-compile.
        return join_lookups(keys_df, lookups).coalesce(self.grid.partitions)

    def _combine(
        self, shops: DataFrame, items: DataFrame, scoring_df: DataFrame | None
    ) -> DataFrame:
        if scoring_df is None:
            return self.grid.expand(items, shops).withColumn(
                SCORE_ID, lit(None).cast("long")
            )
        return self.grid.expand_with_list(
            items, shops, scoring_df, self.config.score_month
        )

    def _finished_axis(self, entity: str) -> DataFrame:
        is_history = is_history_month(self.config)
        lags = collect_lags(
            col(MONTH), is_history, ordered_entity_window(entity), self._all_lags
        )
        measure_columns = [
            name
            for name in self.cells.columns
            if name not in (*CELL_KEY, *CODE_COLUMNS)
        ]
        axis_df = self.axes[entity].withColumn(f"{entity}_lags", lags)
        return axis_df.filter(is_history | col(LISTING_COUNT).isNotNull()).drop(
            *measure_columns
        )


def _cluster_keys_by_category(items: DataFrame) -> DataFrame:
    """Return the item axis keys, clustered by month and category within each partition.

    Rows in a cluster share most values, so the written table compresses well without a sort.
    """
    code_columns = [name for name in CODE_COLUMNS_BY_KEY[ITEM] if name in items.columns]
    grouped_df = items.groupBy(ITEM_PARTITION, MONTH, *code_columns).agg(
        collect_list(struct(ITEM)).alias("items")
    )
    return grouped_df.select(MONTH, ITEM_PARTITION, inline("items"))


def build_panel(
    sales: DataFrame,
    score_pairs: DataFrame | None = None,
    shops: DataFrame | None = None,
    items: DataFrame | None = None,
    categories: DataFrame | None = None,
    *,
    measures: Sequence[str] = UNIT_MEASURES,
    store_cells: bool = True,
    config: Config = DEFAULT_CONFIG,
) -> Panel:
    """Build the panel in a single scan of raw sales. ``measures`` names the aggregates to keep."""
    totals_df = compute_monthly_totals(clean_daily_sales(sales, config), measures)
    optional_dfs = (score_pairs, shops, items, categories)
    return build_panel_from_totals(
        totals_df, *optional_dfs, store_cells=store_cells, config=config
    )


def build_panel_from_totals(
    totals_df: DataFrame,
    score_pairs: DataFrame | None = None,
    shops: DataFrame | None = None,
    items: DataFrame | None = None,
    categories: DataFrame | None = None,
    *,
    store_cells: bool = True,
    config: Config = DEFAULT_CONFIG,
) -> Panel:
    """Build the panel from totals per month, shop and item, plus scoring pairs and dimension codes.

    Pairs that become duplicates after shop ids are remapped each keep their row. Both axes are
    materialized, as are the cells unless ``store_cells`` is false, which saves a write when
    features use only the axes.
    """
    if score_pairs is None:
        scoring_df = None
        null_long = lit(None).cast("long")
        cells_df = totals_df.withColumns(
            {FIRST_SCORE_ID: null_long, LISTING_COUNT: null_long}
        )
    else:
        scoring_df = build_scoring_rows(score_pairs, config)
        scoring_cells_df = scoring_df.groupBy(*CELL_KEY).agg(
            F.min(SCORE_ID).alias(FIRST_SCORE_ID), count("*").alias(LISTING_COUNT)
        )
        cells_df = totals_df.unionByName(scoring_cells_df, allowMissingColumns=True)
    cells_df = join_dimension_codes(cells_df, shops, items, categories, config)
    if store_cells:
        cells_df = materialize(cells_df, "cells")
    if NET_UNITS in cells_df.columns:
        cells_df = cells_df.withColumn(
            TARGET, target_from_net_units(col(NET_UNITS), config)
        )

    spark = cells_df.sparkSession
    axes, size_metrics = _materialize_axes(cells_df)
    max_item_scoring_rows = size_metrics.pop("most_listings")
    grid = Grid.of(spark, **size_metrics)
    return Panel(
        config=config,
        grid=grid,
        cells=cells_df,
        score_rows=scoring_df,
        has_hot_listing=max_item_scoring_rows > limits.TASK_ROWS.of(spark),
        totals=axes,
        axes={
            SHOP: axes[SHOP].coalesce(1) if grid.few_shops else axes[SHOP],
            ITEM: grid.by_item(axes[ITEM]),
        },
    )


def _materialize_axes(
    cells_df: DataFrame,
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Aggregate cells per shop and per item in one pass, observing size metrics during the write."""
    keys_by_entity = {
        entity: [entity, *[name for name in code_columns if name in cells_df.columns]]
        for entity, code_columns in CODE_COLUMNS_BY_KEY.items()
    }
    measure_columns = [
        name
        for name in cells_df.columns
        if name not in (*CELL_KEY, *CODE_COLUMNS, FIRST_SCORE_ID)
    ]
    axes_df = cells_df.groupingSets(
        [[MONTH, *keys_by_entity[SHOP]], [MONTH, *keys_by_entity[ITEM]]],
        MONTH,
        *keys_by_entity[SHOP],
        *keys_by_entity[ITEM],
    ).agg(
        when(grouping(SHOP) == 0, SHOP).otherwise(ITEM).alias("axis"),
        F.sum(coalesce(LISTING_COUNT, lit(1))).alias("filled_rows"),
        F.min(FIRST_SCORE_ID).alias(FIRST_SCORE_ID),
        *[F.sum(name).alias(name) for name in measure_columns],
    )
    observation = Observation()
    is_item = isnotnull(ITEM)
    axes_df = axes_df.observe(
        observation,
        count(SHOP).alias("shop_months"),
        count(ITEM).alias("item_months"),
        approx_count_distinct(MONTH, 0.2).alias("months"),
        F.sum(when(is_item, col("filled_rows"))).alias("filled_rows"),
        F.max(when(is_item, col(LISTING_COUNT))).alias("most_listings"),
    )
    materialized_df = materialize(
        axes_df.drop("filled_rows"), "axes", partition_by=["axis"]
    )
    axes = {
        entity: materialized_df.filter(col("axis") == entity).select(
            MONTH, *keys, FIRST_SCORE_ID, *measure_columns
        )
        for entity, keys in keys_by_entity.items()
    }
    return axes, {name: value or 0 for name, value in observation.get.items()}


def build_scoring_rows(
    score_pairs: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Convert the scoring pairs to rows of the scoring month, with shop ids remapped."""
    return remap_shop_ids(score_pairs, config).select(
        lit(config.score_month).alias(MONTH), SHOP, ITEM, col("id").alias(SCORE_ID)
    )


def entity_window(entity: str) -> WindowSpec:
    """Return a window that partitions an axis by shop or by item."""
    return Window.partitionBy(*(ITEM_KEY if entity == ITEM else [entity]))


def ordered_entity_window(entity: str) -> WindowSpec:
    """Return ``entity_window`` ordered by month."""
    return entity_window(entity).orderBy(MONTH)
