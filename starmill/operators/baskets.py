"""Market basket analysis: item co-occurrence counts and frequent itemsets."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from starmill.operators.joins import lookup
from starmill.operators.keys import add_surrogate_key
from starmill.sources.scratch import materialize

BLOCK_SIZE = 2048


class Baskets:
    """A sparse basket-by-item matrix built from line items and partitioned into item blocks.

    Pair counts are the product of the matrix's transpose and the matrix. No row holds more than ``block_size`` items,
    so a very large basket is split into tiles across many tasks. Identical tiles are multiplied once, and pairs are
    partially aggregated within each task, so only pair totals are shuffled.

    Args:
        lines: Line items without nulls. Duplicate items within a basket count once.
        basket_keys: The columns that identify a basket.
        item: The column that identifies an item.
        min_baskets: Minimum basket count for an item or pair to be reported. Rare items are pruned before pairing.
        block_size: The number of items per block.
    """

    def __init__(
        self,
        lines: DataFrame,
        basket_keys: Sequence[str],
        item: str,
        min_baskets: int = 1,
        block_size: int = BLOCK_SIZE,
    ) -> None:
        self._basket = list(basket_keys)
        self._min_baskets = min_baskets
        lines = lines.select(*basket_keys, col(item).alias("item"))
        # Index items by descending frequency so most baskets fit entirely in the first block.
        frequent_items = (
            lines.groupBy("item").count().filter(col("count") >= min_baskets)
        )
        self._items = add_surrogate_key(
            frequent_items, "index", [-col("count"), "item"], start=0
        ).drop("count")
        self._has_many_blocks = self._items.count() > block_size
        block = floor(coalesce("index", lit(0)) / block_size).alias("block")
        self._segments = materialize(
            lookup(lines, self._items, ["item"], "left")
            .groupBy(*basket_keys, block)
            .agg(sort_array(collect_set("index")).alias("indexes"))
        )

    def count(self) -> int:
        """Return the number of baskets."""
        baskets = (
            self._segments.select(*self._basket).distinct()
            if self._has_many_blocks
            else self._segments
        )
        return baskets.count()

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        counts = (
            self._segments.select(explode("indexes").alias("index"))
            .groupBy("index")
            .count()
        )
        frequent = counts.filter(col("count") >= self._min_baskets)
        return frequent.join(self._items, "index").select(
            "item", col("count").alias("baskets")
        )

    def pair_counts(self) -> DataFrame:
        """Return each item pair ``a`` < ``b`` with the number of ``baskets`` that contain both."""
        tiles = self._tiles().groupBy("left", "right").agg(F.count("*").alias("copies"))
        paired_indexes = coalesce(
            "right", F.slice("left", col("position") + 2, size("left"))
        )
        counts = (
            tiles.select("*", posexplode("left").alias("position", "first"))
            .select("first", explode(paired_indexes).alias("second"), "copies")
            .groupBy("first", "second")
            .agg(F.sum("copies").alias("baskets"))
            .filter(col("baskets") >= self._min_baskets)
        )
        for side in ("first", "second"):
            counts = lookup(counts, self._items.toDF(side, f"{side}_item"), [side])
        item_columns = ("first_item", "second_item")
        return counts.select(
            least(*item_columns).alias("a"),
            greatest(*item_columns).alias("b"),
            "baskets",
        )

    def _tiles(self) -> DataFrame:
        """Pair each segment with itself (null ``right``) and with every later segment in the same basket."""
        left = self._segments.withColumnRenamed("indexes", "left")
        null_right = lit(None).cast("array<bigint>").alias("right")
        diagonal = left.filter(size("left") > 1).select("left", null_right)
        if not self._has_many_blocks:
            return diagonal
        right = self._segments.filter(col("block") > 0).withColumnsRenamed(
            {"indexes": "right", "block": "later"}
        )
        off_diagonal = left.join(right, self._basket).filter(
            col("block") < col("later")
        )
        return diagonal.union(off_diagonal.select("left", "right"))


def mine_itemsets(
    lines: DataFrame,
    basket_keys: Sequence[str],
    item: str,
    min_baskets: int,
    min_support: Fraction,
) -> DataFrame:
    """Mine itemsets that meet both thresholds with FP-growth, returning sorted ``items``, ``baskets`` and ``support``.

    Infrequent items are pruned first, which bounds the size of a collected basket by the mean number of lines per
    basket divided by ``min_support``.
    """
    n_baskets = lines.select(*basket_keys).distinct().count()
    min_count = max(min_baskets, ceil(n_baskets * min_support))
    frequent_items = materialize(
        lines.groupBy(item).count().filter(col("count") >= min_count)
    )
    frequent_lines = lookup(lines, frequent_items, [item], "left_semi")
    transactions = materialize(
        frequent_lines.groupBy(*basket_keys)
        .agg(collect_set(item).alias("items"))
        .select("items")
    )
    # FP-growth rounds minSupport up to a count, so subtract half a basket to avoid floating-point rounding errors.
    adjusted_support = (min_count - 0.5) / max(transactions.count(), min_count)
    itemsets = (
        FPGrowth(minSupport=adjusted_support)
        .fit(transactions)
        .freqItemsets.filter(col("freq") >= min_count)
    )
    return itemsets.select(
        sort_array("items").alias("items"),
        col("freq").alias("baskets"),
        try_divide("freq", lit(n_baskets)).alias("support"),
    )
