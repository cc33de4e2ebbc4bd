"""The eleven aggregation grains at which monthly mean sales are computed over the panel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from panelforge.columns import CATEGORY, CITY, ITEM, SHOP, SUBTYPE, TYPE
from panelforge.config import DEFAULT_CONFIG, Config

SHOP_KEYS = (SHOP, CITY)
ITEM_KEYS = (ITEM, CATEGORY, TYPE, SUBTYPE)
ALL_KEYS = (*SHOP_KEYS, *ITEM_KEYS)


@dataclass(frozen=True)
class Grain:
    """An aggregation level defined by at most one shop key and one item key."""

    name: str
    keys: tuple[str, ...]
    all_lags: bool = False

    @property
    def column(self) -> str:
        """The name of the mean column, without the lag suffix."""
        return f"date_{self.name}_avg_item_cnt" if self.keys else "date_avg_item_cnt"

    def lags(self, config: Config = DEFAULT_CONFIG) -> tuple[int, ...]:
        """Return the lags included in the feature table for this grain."""
        return config.lags if self.all_lags else (1,)

    def has_group(self) -> Column:
        """Return a predicate that all grouping keys are non-null; other rows belong to no group."""
        return expr(" AND ".join(f"{key} IS NOT NULL" for key in self.keys) or "true")


# Listed in the feature table's column order.
GRAINS = {
    grain.name: grain
    for grain in (
        Grain("all", ()),
        Grain("item", (ITEM,), all_lags=True),
        Grain("shop", (SHOP,), all_lags=True),
        Grain("cat", (CATEGORY,)),
        Grain("shop_cat", (SHOP, CATEGORY)),
        Grain("shop_type", (SHOP, TYPE)),
        Grain("shop_subtype", (SHOP, SUBTYPE)),
        Grain("city", (CITY,)),
        Grain("item_city", (ITEM, CITY)),
        Grain("type", (TYPE,)),
        Grain("subtype", (SUBTYPE,)),
    )
}

# Grains split by what they depend on: only the shop, the item itself, or the item's category.
SHOP_GRAINS = tuple(GRAINS[name] for name in ("all", "shop", "city"))
ITEM_GRAINS = (GRAINS["item"], GRAINS["item_city"])
CATEGORY_GRAINS = tuple(
    g for g in GRAINS.values() if g not in SHOP_GRAINS + ITEM_GRAINS
)


def filter_grain_keys(candidates: Sequence[str], grains: Sequence[Grain]) -> list[str]:
    """Return the candidate keys used by at least one of the grains."""
    return [key for key in candidates if any(key in grain.keys for grain in grains)]


def aggregate_by_grains(
    df: DataFrame,
    grains: Sequence[Grain],
    common_keys: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate at several grains in one pass using grouping sets.

    Keys that are not part of a row's ``grain`` are null.
    """
    keys = filter_grain_keys(ALL_KEYS, grains)

    def grouping_id(grain: Grain) -> int:
        return sum(
            1 << i for i, key in enumerate(reversed(keys)) if key not in grain.keys
        )

    grouped = df.groupingSets(
        [[*common_keys, *grain.keys] for grain in grains], *common_keys, *keys
    )
    labels = [
        when((col("grain") == grouping_id(grain)) & grain.has_group(), grain.name)
        for grain in grains
    ]
    return (
        grouped.agg(F.grouping_id().alias("grain"), *aggregates)
        .withColumn("grain", coalesce(*labels))
        .dropna(subset="grain")
    )
