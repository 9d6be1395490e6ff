"""Price elasticity estimation and sales anomaly detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    regr_intercept,
    regr_r2,
    regr_slope,
    rint,
    signum,
    struct,
    when,
)

from starmill.functions.conditions import all_not_null
from starmill.functions.money import safe_divide
from starmill.operators.frames import explode_records
from starmill.operators.joins import lookup
from starmill.retail.sales import sale_rows
from starmill.retail.tables import read_table
from starmill.sources.scratch import materialize

MIN_ELASTICITY_SALES = 30

# Pairs of binned features whose joint frequencies make up the anomaly model.
BIN_COMBINATIONS = {
    "price_and_markup": ("price_bin", "markup_bin"),
    "price_and_discount": ("price_bin", "discount_bin"),
    "quantity_and_discount": ("quantity_bin", "discount_bin"),
    "quantity_and_hour": ("quantity_bin", "hour_bin"),
}
# Bins are clamped to [-MAX_ABS_BIN, MAX_ABS_BIN], which bounds the model size for any input.
MAX_ABS_BIN = 24
MISSING_BIN = MAX_ABS_BIN + 1


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity as the least-squares slope of log quantity on log price."""
    log_quantity = log("quantity")
    log_price = log("unit_price")
    has_variance = (F.min("quantity") < F.max("quantity")) & (
        F.min("unit_price") < F.max("unit_price")
    )
    return (
        read_table(spark, data_dir, "raw_sales")
        .filter(
            all_not_null("product_id") & (col("quantity") > 0) & (col("unit_price") > 0)
        )
        .groupBy("product_id")
        .agg(
            sale_rows(),
            regr_slope(log_quantity, log_price).alias("elasticity"),
            regr_intercept(log_quantity, log_price).alias("intercept"),
            regr_r2(log_quantity, log_price).alias("r_squared"),
            has_variance.alias("varies"),
        )
        .filter((col("sale_rows") >= MIN_ELASTICITY_SALES) & col("varies"))
        .drop("varies")
    )


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sale by the rarity of its price, markup, discount, quantity and hour combinations across all sales.

    A bin combination that is e^s times rarer than the most common one adds s to ``anomaly_score``, so a typical sale
    scores near 0. ``rarest_mix`` names the feature pair that contributes most. A bulk order and a discount can each
    be common but score high together, which a single-column rule would miss.
    """
    sales = read_table(spark, data_dir, "raw_sales").drop(
        "customer_id", "payment_type", "channel"
    )
    binned = _with_bins(sales, read_table(spark, data_dir, "raw_products"))
    bin_pairs = explode_records(
        {"mix": lit(pair), "x": x, "y": y} for pair, (x, y) in BIN_COMBINATIONS.items()
    )
    counts = binned.select(bin_pairs).groupBy("mix", "x", "y").count()
    rarity = log(F.max("count").over(Window.partitionBy("mix")) / col("count"))
    model = materialize(counts.select("mix", "x", "y", rarity.alias("rarity")))

    for pair, features in BIN_COMBINATIONS.items():
        binned = lookup(
            binned,
            model.filter(col("mix") == pair).drop("mix").toDF(*features, pair),
            features,
            "left",
        )
    rarest = greatest(
        *(
            struct(col(pair).alias("rarity"), lit(pair).alias("mix"))
            for pair in BIN_COMBINATIONS
        )
    )
    return binned.select(
        *sales.columns,
        sum(col(pair) for pair in BIN_COMBINATIONS).alias("anomaly_score"),
        rarest["mix"].alias("rarest_mix")
    )


def _with_bins(sales: DataFrame, products: DataFrame) -> DataFrame:
    costs = products.groupBy("product_id").agg(F.min("unit_cost").alias("unit_cost"))
    median_prices = sales.groupBy("product_id").agg(
        percentile_approx("unit_price", 0.5, 100).alias("usual_price")
    )
    product_stats = materialize(median_prices.join(costs, "product_id", "left"))
    quantity = col("quantity").cast("double")
    return lookup(sales, product_stats, ["product_id"], "left").withColumns(
        {
            "price_bin": _to_bin(2 * log2(safe_divide("unit_price", "usual_price"))),
            "markup_bin": _to_bin(log2(safe_divide("unit_price", "unit_cost"))),
            "discount_bin": _to_bin(
                10 * safe_divide("discount", quantity * col("unit_price"))
            ),
            "quantity_bin": _to_bin(signum(quantity) * log2(F.abs(quantity) + 1)),
            "hour_bin": _to_bin(floor(hour("order_datetime") / 3)),
        }
    )


def _to_bin(value: Column) -> Column:
    bin_index = greatest(least(rint(value), lit(MAX_ABS_BIN)), lit(-MAX_ABS_BIN))
    return when(value.isNull(), MISSING_BIN).otherwise(bin_index.cast("int"))
