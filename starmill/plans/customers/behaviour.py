"""Customer purchase, retention and channel analytics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, datediff

from starmill.functions.conditions import all_not_null
from starmill.functions.dates import date_of, month_index, month_start
from starmill.operators.history import aggregate_as_of
from starmill.operators.quantiles import with_quantile_scores
from starmill.operators.ranking import most_frequent_per_group
from starmill.operators.windows import SlicedWindow
from starmill.retail.incremental import build_version_history
from starmill.retail.members import member_activity
from starmill.retail.sales import (
    is_member,
    sale_date,
    sale_month,
    sale_period,
    sale_rows,
    total_net_amount,
)
from starmill.retail.tables import read_table

RFM_LEVELS = 5
# Spend is ranked in ranges of this many currency units, so a task handles at most 100,000 distinct amounts.
SPEND_SLICE_WIDTH = 1000


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase totals, top product and top store per registered customer, including those with no sales."""
    customers = (
        read_table(spark, data_dir, "raw_customers")
        .select("customer_id")
        .dropna()
        .distinct()
    )
    sales = read_table(spark, data_dir, "raw_sales").filter(all_not_null("customer_id"))
    purchases = sales.groupBy("customer_id").agg(
        sale_rows(),
        count_distinct(date_of("order_datetime")).alias("sale_days"),
        *sale_period(),
        total_net_amount(),
    )
    summary = (
        customers.join(purchases, "customer_id", "left")
        .join(
            most_frequent_per_group(
                sales, "customer_id", "product_id", "top_product_id"
            ),
            "customer_id",
            "left",
        )
        .join(
            most_frequent_per_group(sales, "customer_id", "store_id", "top_store_id"),
            "customer_id",
            "left",
        )
        .fillna(0, ["sale_rows", "sale_days"])
    )
    return summary.select(*summary.drop("total_net_amount").columns, "total_net_amount")


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each member from 1 to 5 on recency, frequency and monetary value (RFM), using exact quintiles."""
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    members = member_activity(read_table(spark, data_dir, "raw_sales"))
    return with_quantile_scores(
        members, measures, RFM_LEVELS, slice_width=SPEND_SLICE_WIDTH
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly sign-up cohort that buys in its sign-up month and in each later month."""
    cohorts = (
        read_table(spark, data_dir, "raw_customers")
        .filter(all_not_null("customer_id", "signup_date"))
        .groupBy("customer_id")
        .agg(month_start(F.min("signup_date")).alias("cohort_month"))
    )
    active_months = (
        read_table(spark, data_dir, "raw_sales")
        .filter(all_not_null("customer_id", "order_datetime"))
        .select("customer_id", month_index("order_datetime").alias("month_index"))
        .distinct()
    )
    active_counts = (
        active_months.join(cohorts, "customer_id")
        .groupBy(
            "cohort_month",
            (col("month_index") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
        .filter(col("months_since") >= 0)
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    retention = col("active_customers") / col("cohort_size")
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention.alias("retention"),
    )


def channel_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count channel transitions between members' consecutive orders, including same-channel transitions."""
    orders = (
        read_table(spark, data_dir, "raw_sales")
        .filter(is_member() & all_not_null("order_datetime", "channel"))
        .select("customer_id", "order_datetime", "channel")
        .distinct()
    )
    window = SlicedWindow(
        ["customer_id"],
        order_by=["order_datetime", "channel"],
        slice_by=date_of("order_datetime"),
    )
    transitions = (
        window.with_previous(orders, "earlier", "channel", sale_date())
        .filter(all_not_null("earlier"))
        .groupBy(
            col("earlier.channel").alias("from_channel"),
            col("channel").alias("to_channel"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("members"),
            avg(datediff(date_of("order_datetime"), "earlier.sale_date")).alias(
                "mean_gap_days"
            ),
        )
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_channel"))
    return transitions.select(
        "from_channel",
        "to_channel",
        "moves",
        "members",
        share.alias("move_share"),
        "mean_gap_days",
    )


def sales_by_tier_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the customer's loyalty tier as of each sale, rather than their current tier."""
    initial_tiers = (
        read_table(spark, data_dir, "raw_customers")
        .groupBy("customer_id")
        .agg(F.min("loyalty_tier").alias("loyalty_tier"))
    )
    updates = read_table(spark, data_dir, "customer_updates")
    tier_history = build_version_history(
        initial_tiers, updates, "customer_id", ["loyalty_tier"]
    )
    sales = read_table(spark, data_dir, "raw_sales").filter(
        all_not_null("order_datetime")
    )
    return (
        aggregate_as_of(
            sales,
            tier_history,
            "customer_id",
            "order_datetime",
            [sale_rows(), total_net_amount()],
        )
        .groupBy(sale_month(), "loyalty_tier")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            count_distinct("customer_id").alias("customers"),
            F.sum("total_net_amount").alias("total_net_amount"),
        )
    )
