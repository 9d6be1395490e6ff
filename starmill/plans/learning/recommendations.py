"""Product recommendations using implicit-feedback matrix factorisation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, log1p

from starmill.functions.conditions import all_not_null
from starmill.operators.factorisation import (
    TILE_SIZE,
    ImplicitALS,
    recommend_unrated_items,
)
from starmill.retail.sales import is_member
from starmill.retail.tables import TIMESTAMP, read_table
from starmill.sources.scratch import materialize, materialize_with_cleanup

CUTOFF_DATE = date(2025, 10, 1)
TOP_K = 5


def product_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Recommend the top five unpurchased products for each loyalty member, training on purchases before the cutoff."""
    before_cutoff = col("order_datetime") < lit(cut_off).cast(TIMESTAMP)
    return recommend(
        read_table(spark, data_dir, "raw_sales").filter(
            is_member() & all_not_null("product_id") & before_cutoff
        )
    )


def recommend(
    purchases: DataFrame, places: int = TOP_K, *, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each customer's top ``places`` products, ranked by ``place``, among those only other customers bought.

    ``tile_size`` limits memory use per task and does not affect the result.
    """
    by_user_item = purchases.groupBy(
        col("customer_id").alias("user"), col("product_id").alias("item")
    )

    def build_recommendations() -> DataFrame:
        ratings = materialize(by_user_item.agg(log1p(count("*")).alias("rating")))
        return recommend_unrated_items(
            *ImplicitALS().fit(ratings), ratings, places, tile_size
        )

    recommendations = materialize_with_cleanup(
        purchases.sparkSession, build_recommendations
    )
    return recommendations.select(
        col("user").alias("customer_id"), "place", col("item").alias("product_id")
    )
