"""Market basket analysis for combo offers and menu design. A basket is the set of distinct products in one order."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from starmill.functions.conditions import all_not_null
from starmill.operators.baskets import Baskets, mine_itemsets
from starmill.operators.graph import pagerank
from starmill.operators.joins import lookup, materialize_if_large
from starmill.retail.sales import ORDER_KEY
from starmill.retail.tables import read_table

MIN_BASKETS = 5
MIN_ITEMSET_SUPPORT = Fraction(1, 1000)
PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five baskets, with the confidence and lift of the rule a -> b."""
    baskets = Baskets(
        _read_order_lines(spark, data_dir), ORDER_KEY, "product_id", MIN_BASKETS
    )
    pairs = baskets.pair_counts().toDF("product_a", "product_b", "pair_baskets")
    product_counts = materialize_if_large(baskets.item_counts())
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            product_counts.toDF(f"product_{side}", f"{side}_baskets"),
            [f"product_{side}"],
        )
    confidence = col("pair_baskets") / col("a_baskets")
    return pairs.withColumns(
        {
            "confidence": confidence,
            "lift": confidence * baskets.count() / col("b_baskets"),
        }
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product itemsets that appear in at least five baskets and have at least 0.1% support."""
    itemsets = mine_itemsets(
        _read_order_lines(spark, data_dir),
        ORDER_KEY,
        "product_id",
        MIN_BASKETS,
        MIN_ITEMSET_SUPPORT,
    )
    return itemsets.select(
        array_join("items", ",").alias("products"),
        size("items").alias("set_size"),
        "baskets",
        "support",
    )


def product_affinity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the product co-purchase graph. High scores identify the products most central to the menu."""
    edges = Baskets(
        _read_order_lines(spark, data_dir), ORDER_KEY, "product_id"
    ).pair_counts()
    ranks = pagerank(
        edges.withColumnRenamed("baskets", "weight"),
        PAGERANK_ITERATIONS,
        PAGERANK_DAMPING,
    )
    return ranks.withColumnRenamed("node", "product_id")


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_sales").filter(
        all_not_null(*ORDER_KEY, "product_id")
    )
