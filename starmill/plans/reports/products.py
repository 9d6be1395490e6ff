"""Product revenue and margin reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    lit,
    log,
    quarter,
    when,
    year,
)

from starmill.functions.conditions import at_least, all_not_null
from starmill.functions.money import net_amount, safe_divide
from starmill.operators.history import aggregate_as_of
from starmill.operators.joins import lookup
from starmill.operators.ranking import top_n_per_group
from starmill.operators.windows import SlicedWindow
from starmill.retail.incremental import build_version_history
from starmill.retail.sales import (
    sale_month,
    sale_rows,
    total_net_amount,
    total_quantity,
)
from starmill.retail.star import PREMIUM_COST_THRESHOLD
from starmill.retail.tables import read_table

TOP_N = 5
# A product qualifies for a class if higher-ranked products account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95
# Ranking is partitioned by store and log-scale revenue band. Revenues in a band are within this factor of each other.
REVENUE_BAND_RATIO = 1.1


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost and margin by quarter, category, sub-category and premium flag, at the listed unit cost."""
    quarter_columns = [
        year("order_datetime").alias("sale_year"),
        quarter("order_datetime").alias("sale_quarter"),
    ]
    quarterly_sales = (
        read_table(spark, data_dir, "raw_sales")
        .filter(all_not_null("product_id", "order_datetime", net_amount()))
        .groupBy("product_id", *quarter_columns)
        .agg(sale_rows(), total_quantity(), total_net_amount())
    )
    products = (
        read_table(spark, data_dir, "raw_products")
        .filter(all_not_null("unit_cost"))
        .select("product_id", "category", "sub_category", "unit_cost")
    )
    premium_flag = at_least("unit_cost", PREMIUM_COST_THRESHOLD).alias("premium_flag")
    return (
        lookup(quarterly_sales, products, ["product_id"])
        .groupBy("sale_year", "sale_quarter", "category", "sub_category", premium_flag)
        .agg(F.sum("sale_rows").alias("sale_rows"), *_margin_aggregates())
        .withColumn("margin_rate", safe_divide("margin", "total_net_amount"))
    )


def margin_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly margin using the unit cost as of each sale's timestamp."""
    products = read_table(spark, data_dir, "raw_products")
    initial_costs = products.groupBy("product_id").agg(
        F.min("unit_cost").alias("unit_cost")
    )
    cost_history = build_version_history(
        initial_costs,
        read_table(spark, data_dir, "product_updates"),
        "product_id",
        ["unit_cost"],
    )
    sales = read_table(spark, data_dir, "raw_sales").filter(
        all_not_null("product_id", "order_datetime")
    )
    has_net_amount = all_not_null(net_amount())
    aggregates = [
        sale_rows(),
        count_if(has_net_amount).alias("priced_rows"),
        F.sum(when(has_net_amount, col("quantity"))).alias("total_quantity"),
        total_net_amount(),
    ]
    return (
        aggregate_as_of(sales, cost_history, "product_id", "order_datetime", aggregates)
        .groupBy("product_id", sale_month())
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.sum(
                when(all_not_null("unit_cost"), col("priced_rows")).otherwise(0)
            ).alias("costed_rows"),
            *_margin_aggregates(),
        )
    )


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by net revenue for each store and month."""
    monthly_sales = (
        read_table(spark, data_dir, "raw_sales")
        .filter(all_not_null("store_id", "product_id", "order_datetime", net_amount()))
        .groupBy("store_id", sale_month(), "product_id")
        .agg(total_quantity(), total_net_amount())
    )
    order_by = [desc("total_net_amount"), "product_id"]
    return top_n_per_group(
        monthly_sales, ["store_id", "month_start"], order_by, TOP_N, "place"
    ).select(
        "store_id",
        "month_start",
        "place",
        "product_id",
        "total_quantity",
        "total_net_amount",
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each store's products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue = col("total_net_amount")
    product_revenue = (
        read_table(spark, data_dir, "raw_sales")
        .filter(all_not_null("store_id", "product_id"))
        .groupBy("store_id", "product_id")
        .agg(total_net_amount())
        .filter(revenue > 0)
    )
    revenue_band = floor(log(REVENUE_BAND_RATIO, revenue))
    revenue_window = SlicedWindow(
        ["store_id"], order_by=[-revenue, "product_id"], slice_by=-revenue_band
    )
    ranked = revenue_window.with_sums(
        product_revenue, {"products": lit(1), "revenue": revenue}
    )
    preceding_revenue = col("revenue_so_far") - revenue
    store_revenue = col("revenue_in_all")
    abc_class = (
        when(preceding_revenue * 100 < store_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < store_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "store_id",
        "product_id",
        col("products_so_far").cast("int").alias("place"),
        revenue,
        safe_divide("revenue_so_far", store_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _margin_aggregates() -> list[Column]:
    """Return revenue, cost and margin aggregates for pre-aggregated sales, excluding rows with a null ``unit_cost``."""
    revenue = F.sum(when(all_not_null("unit_cost"), col("total_net_amount")))
    cost = F.sum(col("total_quantity") * col("unit_cost"))
    return [
        revenue.alias("total_net_amount"),
        cost.alias("total_cost"),
        (revenue - cost).alias("margin"),
    ]
