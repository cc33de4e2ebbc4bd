"""Mean monthly sales per group of panel rows, and their lags.

Means include zero-sales rows without generating them: a group's total comes from the cells with
sales, and its row count is its active shops times its active items. Intermediate tables hold
*blocks*: partial aggregates (``total`` and ``cell_count``) at the finest level several grains share.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from panelforge import limits
from panelforge.columns import (
    CATEGORY,
    CITY,
    CODE_COLUMNS_BY_KEY,
    ITEM,
    MONTH,
    SHOP,
    SUBTYPE,
    TARGET,
    TYPE,
)
from panelforge.config import DEFAULT_CONFIG, Config
from panelforge.operators.grains import (
    CATEGORY_GRAINS,
    GRAINS,
    ITEM_GRAINS,
    SHOP_GRAINS,
    SHOP_KEYS,
    Grain,
    filter_grain_keys,
    aggregate_by_grains,
)
from panelforge.operators.grid import ITEM_KEY
from panelforge.operators.joins import make_lookup_join, estimate_row_bytes
from panelforge.operators.lags import add_calendar_lags, lag_column_name
from panelforge.operators.monthly import is_history_month
from panelforge.operators.panel import Lookup, Panel, join_lookups
from panelforge.sources.scratch import materialize

ITEM_MEAN, ITEM_CITY_MEAN = ITEM_GRAINS


def mean_lag_columns(config: Config = DEFAULT_CONFIG) -> list[str]:
    """Return the names of the feature table's lagged mean columns, in order."""
    return [
        lag_column_name(grain.column, k)
        for grain in GRAINS.values()
        for k in grain.lags(config)
    ]


def add_mean_lags(panel: Panel, grain_names: Sequence[str] = tuple(GRAINS)) -> Panel:
    """Add the lagged means of the named grains; the panel must have the code columns they use.

    A value is null if the shop-item pair has no row in the lag month, even if its group has a mean.
    """
    grains = [GRAINS[name] for name in grain_names]
    config = panel.config
    if shop_grains := [grain for grain in grains if grain in SHOP_GRAINS]:
        lags = {grain.column: grain.lags(config) for grain in shop_grains}
        panel = panel.with_axis(
            SHOP,
            add_calendar_lags(_compute_shop_means(panel, shop_grains), lags, [SHOP]),
        )
    if ITEM_MEAN in grains:
        lags = {ITEM_MEAN.column: ITEM_MEAN.lags(config)}
        panel = panel.with_axis(
            ITEM, add_calendar_lags(_compute_item_means(panel), lags, ITEM_KEY)
        )
    if ITEM_CITY_MEAN in grains:
        panel = panel.with_lookups(
            _build_item_city_mean_lookup(panel).lagged(1, [ITEM_CITY_MEAN.column])
        )
    if category_grains := [grain for grain in grains if grain in CATEGORY_GRAINS]:
        columns = [grain.column for grain in category_grains]
        lookup = _build_category_mean_lookup(panel, category_grains).lagged(1, columns)
        panel = (
            _add_salted_lookup(panel, lookup)
            if lookup.skewed
            else panel.with_lookups(lookup)
        )

    available_lags = panel.earlier_rows()
    has_row_at_lag = {k: available_lags.contains(k) for k in {1, *config.lags}}
    features = {}
    for grain in grains:
        for k in grain.lags(config):
            name = lag_column_name(grain.column, k)
            mean = _zero_if_unsold(name) if grain == ITEM_CITY_MEAN else col(name)
            features[name] = when(has_row_at_lag[k], mean)
    return panel.with_features(features)


class MeanLookups(NamedTuple):
    """Monthly mean lookups for all grains. ``item_city`` only has rows for groups with sales."""

    item: Lookup
    item_city: Lookup
    shop: Lookup
    category: Lookup


def build_mean_lookups(panel: Panel) -> MeanLookups:
    """Build the lookups that add same-month means to historical panel rows."""
    shop_means_df = _compute_shop_means(panel, SHOP_GRAINS).select(
        MONTH, SHOP, *[grain.column for grain in SHOP_GRAINS]
    )
    return MeanLookups(
        panel.item_lookup(_compute_item_means(panel), [MONTH], ITEM_MEAN.column),
        _build_item_city_mean_lookup(panel),
        Lookup(panel.grid.shop_side(shop_means_df), [MONTH, SHOP]),
        _build_category_mean_lookup(panel, CATEGORY_GRAINS),
    )


def list_group_means(panel: Panel) -> DataFrame:
    """Return one mean per grain, historical month and group, with the group's keys concatenated."""
    coarse_groups_df = aggregate_by_grains(
        _build_category_blocks(panel, SHOP_KEYS),
        SHOP_GRAINS + CATEGORY_GRAINS,
        [MONTH],
        F.sum("total").alias("total"),
        F.sum("cell_count").alias("cell_count"),
    )
    items_df = _build_axis_blocks(panel, ITEM, SHOP).filter(
        is_history_month(panel.config)
    )
    cities_df = compute_group_sizes(panel, SHOP, [CITY], "cell_count").dropna(
        subset=CITY
    )
    item_cities_df = join_lookups(
        panel.grid.expand(items_df.select(MONTH, *ITEM_KEY), cities_df),
        [panel.item_lookup(_compute_item_city_totals(panel), [CITY, MONTH], "total")],
    )

    def to_output_schema(groups_df: DataFrame, grain: Column, *keys: str) -> DataFrame:
        return groups_df.select(
            grain.alias("grain"),
            MONTH,
            concat_ws(":", *keys).alias("group_key"),
            "cell_count",
            coalesce(_block_mean(), lit(0.0)).alias("mean_target"),
        )

    # In coarse_groups_df, keys that are not part of a row's grain are null, so concat_ws skips them.
    return (
        to_output_schema(
            coarse_groups_df, col("grain"), SHOP, CITY, CATEGORY, TYPE, SUBTYPE
        )
        .union(to_output_schema(items_df, lit(ITEM_MEAN.name), ITEM))
        .union(to_output_schema(item_cities_df, lit(ITEM_CITY_MEAN.name), ITEM, CITY))
    )


def compute_group_sizes(
    panel: Panel, entity: str, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Count the shops or items in each group for each historical month."""
    history_df = panel.totals[entity].filter(is_history_month(panel.config))
    return history_df.groupBy(MONTH, *keys).agg(count("*").alias(count_column))


def _block_mean() -> Column:
    return col("total") / col("cell_count")


def _build_axis_blocks(panel: Panel, entity: str, other_entity: str) -> DataFrame:
    """Convert an axis to blocks, each covering one panel row per member of the other axis."""
    monthly_counts_df = broadcast(
        compute_group_sizes(panel, other_entity, [], "cell_count")
    )
    return (
        panel.axes[entity]
        .join(monthly_counts_df, MONTH, "left")
        .withColumn("total", col(TARGET))
    )


def _compute_shop_means(panel: Panel, grains: Sequence[Grain]) -> DataFrame:
    blocks_df = _build_axis_blocks(panel, SHOP, ITEM)
    return _add_group_means(blocks_df, (SHOP,), grains, panel.grid.few_shops)


def _compute_item_means(panel: Panel) -> DataFrame:
    blocks_df = _build_axis_blocks(panel, ITEM, SHOP)
    return blocks_df.withColumn(ITEM_MEAN.column, _block_mean()).drop(
        "total", "cell_count"
    )


def _compute_item_city_totals(panel: Panel) -> DataFrame:
    """Sum the target per item, city and month. The result is sparse: only groups with sales."""
    grouped = panel.grid.by_item(panel.sold_cells()).groupBy(*ITEM_KEY, CITY, MONTH)
    return grouped.agg(F.sum(TARGET).alias("total"))


def _build_item_city_mean_lookup(panel: Panel) -> Lookup:
    shops_per_city_df = panel.grid.shop_side(
        compute_group_sizes(panel, SHOP, [CITY], "cell_count")
    )
    means_df = (
        _compute_item_city_totals(panel)
        .join(shops_per_city_df, [MONTH, CITY])
        .withColumn(ITEM_CITY_MEAN.column, _block_mean())
    )
    return panel.item_lookup(means_df, [CITY, MONTH], ITEM_CITY_MEAN.column)


def _zero_if_unsold(mean_column: str) -> Column:
    return when(ITEM_CITY_MEAN.has_group(), coalesce(mean_column, lit(0.0)))


def _build_category_mean_lookup(panel: Panel, grains: Sequence[Grain]) -> Lookup:
    """Build one block-level lookup with the means of all given grains, so one join adds them all."""
    shop_keys = filter_grain_keys(SHOP_KEYS, grains)
    keys = (*shop_keys, CATEGORY)
    blocks_df = _build_category_blocks(panel, shop_keys)
    columns = [MONTH, *keys, *[grain.column for grain in grains]]
    num_categories = panel.totals[ITEM].select(CATEGORY).distinct().count()
    max_blocks = num_categories * (
        panel.grid.shop_months if shop_keys else panel.config.score_month
    )
    spark = blocks_df.sparkSession
    can_broadcast = max_blocks * estimate_row_bytes(
        len(columns)
    ) <= limits.BROADCAST_BYTES.of(spark)
    if can_broadcast:
        blocks_df = blocks_df.repartition(spark.sparkContext.defaultParallelism, MONTH)
    means_df = _add_group_means(blocks_df, keys, grains, can_broadcast).select(*columns)
    return Lookup(
        broadcast(means_df) if can_broadcast else means_df,
        [MONTH, *keys],
        skewed=not can_broadcast,
    )


def _add_salted_lookup(panel: Panel, lookup: Lookup) -> Panel:
    """Add a category lookup, salting large categories to spread their items over several tasks.

    Category sizes come from the item axis and the salt from the item id. This avoids generating
    panel rows just to count them, and lets a later month filter be pushed down to the axes.
    """
    shops_per_key = (
        1
        if SHOP in lookup.keys
        else max(1, panel.grid.shop_months // panel.config.score_month)
    )
    items_per_task = max(
        1, limits.TASK_ROWS.of(lookup.table.sparkSession) // shops_per_key
    )
    large_categories_df = (
        panel.totals[ITEM]
        .groupBy(MONTH, CATEGORY)
        .count()
        .groupBy(CATEGORY)
        .agg(ceil(F.max("count") / items_per_task).alias("salts"))
        .filter(col("salts") > 1)
    )
    join_salt_counts = make_lookup_join(
        materialize(large_categories_df, "large-categories"), [CATEGORY]
    )
    salt_column = f"category_salt_{len(panel.lookups)}"
    num_salts = coalesce("salts", lit(1))
    # Items with a null category never match, so they can take any salt.
    item_salt = when(isnull(CATEGORY), col(ITEM)).otherwise(
        pmod(xxhash64(ITEM), num_salts)
    )
    items_df = (
        join_salt_counts(panel.axes[ITEM])
        .withColumn(salt_column, item_salt)
        .drop("salts")
    )
    replicated_df = join_salt_counts(lookup.table).withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    salted_lookup = Lookup(
        replicated_df.drop("salts").hint("merge"), [*lookup.keys, salt_column]
    )
    return panel.with_axis(ITEM, items_df).with_lookups(salted_lookup)


def _build_category_blocks(panel: Panel, shop_keys: Sequence[str]) -> DataFrame:
    """Build one block per month, category and ``shop_keys`` value, including those with no sales."""
    keys = [MONTH, *shop_keys, *CODE_COLUMNS_BY_KEY[ITEM]]
    sizes_df = panel.grid.expand(
        compute_group_sizes(panel, ITEM, CODE_COLUMNS_BY_KEY[ITEM], "items"),
        compute_group_sizes(panel, SHOP, shop_keys, "shops"),
    )
    sales_df = (
        panel.sold_cells()
        if shop_keys
        else panel.totals[ITEM].filter(is_history_month(panel.config))
    )
    return (
        sizes_df.selectExpr(*keys, "0D AS total", "items * shops AS cell_count")
        .union(sales_df.selectExpr(*keys, TARGET, "0L"))
        .groupBy(*keys)
        .agg(F.sum("total").alias("total"), F.sum("cell_count").alias("cell_count"))
    )


def _add_group_means(
    blocks_df: DataFrame,
    block_keys: tuple[str, ...],
    grains: Sequence[Grain],
    use_windows: bool,
) -> DataFrame:
    """Replace each block's total and count with its group's mean at each grain.

    Windows are fastest but put a whole group in one task, so large inputs use joins instead.
    """
    total = F.sum("total")
    cell_count = F.sum("cell_count")
    means_df = blocks_df = (
        blocks_df if use_windows else materialize(blocks_df, "blocks")
    )
    mean_columns = {}
    for grain in grains:
        group_keys = [MONTH, *grain.keys]
        if grain.keys == block_keys:
            mean_columns[grain.column] = _block_mean()
        elif use_windows:
            window = Window.partitionBy(*group_keys)
            mean = total.over(window) / cell_count.over(window)
            mean_columns[grain.column] = when(grain.has_group(), mean)
        else:
            group_means_df = blocks_df.groupBy(*group_keys).agg(
                (total / cell_count).alias(grain.column)
            )
            means_df = means_df.join(
                materialize(group_means_df, "group-means"), group_keys, "left"
            )
    return means_df.withColumns(mean_columns).drop("total", "cell_count")
