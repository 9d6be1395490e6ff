"""Data quality checks on the source tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, struct

from starmill.functions.dates import date_key, date_of
from starmill.functions.money import AMOUNT
from starmill.functions.text import full_name, normalize_code
from starmill.operators.frames import explode_records, union_with_label, union_by_name
from starmill.operators.joins import lookup, materialize_if_large
from starmill.quality import checks
from starmill.quality.gate import enforce, summarize_checks
from starmill.retail.sales import sale_period, sale_rows, total_net_amount
from starmill.retail.tables import MasterTables, read_masters, read_table

REQUIRED_SALES_COLUMNS = (
    ("sale_id",),
    ("order_datetime",),
    ("store_id", "product_id", "customer_id"),
    ("quantity", "unit_price", "discount"),
)
CANDIDATE_KEYS = {
    "raw_sales": (
        ("sale_id",),
        ("order_datetime", "store_id", "product_id", "customer_id"),
    ),
    "sales_feed": (("delivery_id",),),
    "raw_customers": (("customer_id",), ("email",)),
}
SALES_LIMITS = {
    "quantity": (1, 100),
    "unit_price": (Decimal("0.01"), Decimal("500.00")),
}
# The master table column that holds each entity's earliest valid sale date.
START_DATE_COLUMNS = {"store": "opening_date", "customer": "signup_date"}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required columns of the sales export and the sales feed."""
    results = {
        name: checks.not_null(
            read_table(spark, data_dir, name), *REQUIRED_SALES_COLUMNS
        )
        for name in ("raw_sales", "sales_feed")
    }
    return union_with_label(results, "table_name")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows for each candidate key of sales, deliveries and customers."""
    results = {
        name: union_by_name(
            checks.unique(read_table(spark, data_dir, name), key) for key in keys
        )
        for name, keys in CANDIDATE_KEYS.items()
    }
    return union_with_label(results, "table_name").drop("details")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of sales against the master tables and the calendar.

    These checks would always pass on the fact table, since its lookups have already dropped orphan rows.
    """
    sales = read_table(spark, data_dir, "raw_sales").withColumn(
        "date_key", date_key("order_datetime")
    )
    parents = {
        f"{entity}_id": table
        for entity, table in read_masters(spark, data_dir)._asdict().items()
    }
    parents["date_key"] = read_table(spark, data_dir, "ref_calendar")
    return checks.foreign_keys(
        sales, {key: (parent, key) for key, parent in parents.items()}
    ).drop("details")


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales foreign keys missing from the master tables, with the period and revenue the fact table would lose."""
    ids = explode_records(
        {"dimension": lit(entity), "missing_key": f"{entity}_id"}
        for entity in MasterTables._fields
    )
    key = struct("dimension", "missing_key").alias("key")
    sales = read_table(spark, data_dir, "raw_sales").select("*", ids).select("*", key)
    master_keys = (
        _master_ids(spark, data_dir)
        .dropna()
        .toDF("dimension", "missing_key")
        .select(key)
    )
    missing_df = checks.find_missing_keys(
        sales,
        "key",
        master_keys,
        "key",
        [sale_rows(), *sale_period(), total_net_amount()],
    )
    return missing_df.select("key.*", *missing_df.columns[1:])


def orphan_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing IDs that match exactly one master ID ignoring case and padding, with the recoverable revenue."""
    unambiguous_keys = (
        _master_ids(spark, data_dir)
        .groupBy("dimension", normalize_code("master_key").alias("code"))
        .agg(
            F.min("master_key").alias("master_key"), F.max("master_key").alias("rival")
        )
        .filter(col("master_key") == col("rival"))
    )
    orphans = missing_keys(spark, data_dir).withColumn(
        "code", normalize_code("missing_key")
    )
    return orphans.join(unambiguous_keys, ["dimension", "code"]).select(
        "dimension", "missing_key", "master_key", "sale_rows", "total_net_amount"
    )


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers without a two-part name and sales whose unrounded amounts are invalid."""
    gross = col("quantity") * col("unit_price")
    net = gross - col("discount")
    rules = {
        "raw_customers": {"name_has_space": full_name().contains(" ")},
        "raw_sales": {
            "gross_at_least_net": gross >= net,
            "gross_whole_cents": gross == F.round(gross, 2),
            "net_not_negative": net >= 0,
        },
    }
    results = union_by_name(
        checks.row_rules(read_table(spark, data_dir, name), rules[name])
        for name in rules
    )
    return results.select(
        col("check_name").alias("rule_name"), "checked_rows", "violations", "passed"
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range quantities and prices per store."""
    return checks.value_ranges(
        read_table(spark, data_dir, "raw_sales"), SALES_LIMITS, by=["store_id"]
    ).select(
        "store_id",
        "column_name",
        "checked_rows",
        "null_rows",
        "below_rows",
        "above_rows",
        col("min_value").cast(AMOUNT),
        col("max_value").cast(AMOUNT),
        "passed",
    )


def check_sale_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores with sales before their opening date and customers with purchases before their signup date."""
    sales = read_table(spark, data_dir, "raw_sales")
    masters = read_masters(spark, data_dir)

    def count_early_sales(entity: str) -> DataFrame:
        entity_id = col(f"{entity}_id").alias("code")
        start_dates = (
            getattr(masters, entity)
            .groupBy(entity_id)
            .agg(F.min(START_DATE_COLUMNS[entity]).alias("start_date"))
        )
        return (
            lookup(
                sales.select(entity_id, "order_datetime"),
                materialize_if_large(start_dates),
                ["code"],
            )
            .filter(date_of("order_datetime") < col("start_date"))
            .groupBy("code", "start_date")
            .agg(
                count("*").alias("early_rows"),
                F.min("order_datetime").alias("first_sale"),
            )
        )

    return union_with_label(
        {entity: count_early_sales(entity) for entity in START_DATE_COLUMNS}, "entity"
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of the ``admit_delivery`` checks for every daily batch in one pass."""
    feed = read_table(spark, data_dir, "sales_feed").withColumn(
        "batch_date", date_of("received_at")
    )
    group_by = ["batch_date"]
    results = _delivery_checks(
        feed, read_table(spark, data_dir, "raw_stores"), group_by
    )
    batch_sizes = feed.groupBy(*group_by).agg(count("*").alias("batch_rows"))
    return batch_sizes.join(
        summarize_checks(results, group_by, explain_with="violations"), group_by
    ).select(
        "batch_date",
        "batch_rows",
        size("failures").alias("failed_checks"),
        "passed",
        "message",
    )


def admit_delivery(delivery: DataFrame, stores: DataFrame) -> None:
    """Raise ``QualityError`` unless every delivered sale has a timestamp, a unique non-null ID and a known store."""
    enforce(_delivery_checks(delivery, stores, by=[]), explain_with="violations")


def _delivery_checks(
    feed: DataFrame, stores: DataFrame, by: list[str]
) -> list[DataFrame]:
    return [
        checks.not_null(feed, ["sale_id"], by=by),
        checks.not_null(feed, ["order_datetime"], by=by),
        checks.unique(feed, ["sale_id"], by=by),
        checks.foreign_key(feed, "store_id", stores, by=by),
    ]


def _master_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    masters = read_masters(spark, data_dir)._asdict()
    ids = {
        entity: master.select(col(f"{entity}_id").alias("master_key"))
        for entity, master in masters.items()
    }
    return union_with_label(ids, "dimension")
