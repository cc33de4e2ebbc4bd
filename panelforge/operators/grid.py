"""The monthly grid: the cross join of active shops and active items within each month."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from panelforge import limits
from panelforge.columns import CELL_KEY, CODE_COLUMNS, ITEM, MONTH, SHOP
from panelforge.operators.joins import salted_join
from panelforge.sources.scratch import materialize

# The partition id of an item. Windows, aggregations and joins include it in their keys along with
# the item, so that Spark reuses the existing partitioning instead of shuffling.
ITEM_PARTITION = "item_part"
ITEM_KEY = (ITEM_PARTITION, ITEM)


@dataclass(frozen=True)
class Grid:
    """Size statistics of a grid, and the partitioning and join strategy derived from them."""

    shop_months: int
    few_shops: bool
    shop_tiles: int
    item_tiles: int
    partitions: int
    rows: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        months: int,
        shop_months: int,
        item_months: int,
        filled_rows: int,
    ) -> Grid:
        """Plan a grid from the axis row counts and the number of sales or scoring panel rows."""
        avg_shops = shop_months / max(months, 1)
        avg_items = item_months / max(months, 1)
        tile_side = math.sqrt(limits.TASK_ROWS.of(spark))
        estimated_rows = max(filled_rows, math.ceil(avg_shops * item_months))
        return cls(
            shop_months=shop_months,
            few_shops=shop_months <= limits.SHOP_MONTHS.of(spark),
            shop_tiles=max(1, math.ceil(avg_shops / tile_side)),
            item_tiles=max(1, math.ceil(avg_items / tile_side)),
            partitions=limits.task_count(spark, estimated_rows),
            rows=estimated_rows,
        )

    def by_item(self, df: DataFrame) -> DataFrame:
        """Add ``ITEM_PARTITION`` and, if there are few shops, repartition by it.

        Unlike hash partitioning, partitioning by id avoids a shuffle in later joins on more keys.
        With many shops a single item could have too many cells, so repartitioning is skipped.
        """
        keyed_df = df.withColumn(
            ITEM_PARTITION, pmod(F.hash(ITEM), lit(self.partitions))
        )
        return (
            keyed_df.repartitionById(self.partitions, ITEM_PARTITION)
            if self.few_shops
            else keyed_df
        )

    def item_side(self, df: DataFrame) -> DataFrame:
        """Hint a hash join for a ``by_item`` table with small partitions, else a sort-merge join."""
        return df.hint("shuffle_hash" if self.few_shops else "merge")

    def shop_side(self, df: DataFrame) -> DataFrame:
        """Add a size-based join hint to a table with at most one row per month and shop."""
        return df.hint("broadcast" if self.few_shops else "merge")

    def expand(self, items_df: DataFrame, shops_df: DataFrame) -> DataFrame:
        """Cross join item (or item group) rows with shop rows within each month.

        Shuffling on the month alone would send each month to one task. To avoid that, shops are
        broadcast if few; otherwise each month is split into tiles, with each pair in exactly one.
        """
        if self.few_shops:
            return items_df.join(broadcast(shops_df), MONTH)
        tile_keys = [MONTH, "_item_tile", "_shop_tile"]
        tiled_items_df = (
            items_df.withColumn("_item_tile", _hash_tile_id(items_df, self.item_tiles))
            .withColumn("_shop_tile", _explode_tile_ids(self.shop_tiles))
            .repartition(self.partitions, *tile_keys)
        )
        tiled_shops_df = (
            shops_df.withColumn("_shop_tile", _hash_tile_id(shops_df, self.shop_tiles))
            .withColumn("_item_tile", _explode_tile_ids(self.item_tiles))
            .repartition(self.partitions, *tile_keys)
        )
        return tiled_items_df.join(tiled_shops_df.hint("merge"), tile_keys).drop(
            "_item_tile", "_shop_tile"
        )

    def expand_with_list(
        self,
        items_df: DataFrame,
        shops_df: DataFrame,
        scoring_df: DataFrame,
        score_month: int,
    ) -> DataFrame:
        """Like ``expand``, but limit ``score_month`` to the (month, shop, item) scoring rows."""
        is_full_month = col(MONTH) != score_month
        if self.few_shops:
            # A single join: scoring rows match their own shop, other rows every shop in the month.
            shop_join_key = when(is_full_month, 0).otherwise(col(SHOP))
            items_df = items_df.join(
                self.item_side(self.by_item(scoring_df)), [MONTH, *ITEM_KEY], "left"
            )
            items_df = items_df.withColumn("_wanted", shop_join_key).drop(SHOP)
            shops_df = broadcast(shops_df.withColumn("_wanted", shop_join_key))
            return items_df.join(shops_df, [MONTH, "_wanted"]).drop("_wanted")

        items_df = materialize(items_df, "item-axis")
        shops_df = materialize(shops_df, "shop-axis")
        joined_df = scoring_df
        for entity, axis_df in ((SHOP, shops_df), (ITEM, items_df)):
            joined_df = salted_join(
                joined_df,
                axis_df.filter(~is_full_month),
                [MONTH, entity],
                "inner",
                scoring_df,
            )
        full_months_df = self.expand(
            items_df.filter(is_full_month), shops_df.filter(is_full_month)
        )
        return full_months_df.unionByName(joined_df, allowMissingColumns=True)


def _hash_tile_id(df: DataFrame, num_tiles: int) -> Column:
    keys = [name for name in df.columns if name in (*CELL_KEY, *CODE_COLUMNS)]
    return pmod(xxhash64(*keys), lit(num_tiles)).cast("int")


def _explode_tile_ids(num_tiles: int) -> Column:
    return explode(sequence(lit(0), lit(num_tiles - 1)))
