"""Data quality checks on the star schema built from the source tables."""

from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, greatest, lit, when

from starmill.functions.conditions import all_of, holds
from starmill.functions.dates import calendar_attributes, date_from_key, date_key
from starmill.functions.money import net_amount, amount_or_zero, total
from starmill.operators.frames import union_with_label
from starmill.quality.constraints import count_violations
from starmill.retail.sales import (
    count_master_ids,
    sale_date,
    sale_rows,
    with_master_matches,
)
from starmill.retail.star import build_star_schema
from starmill.retail.tables import MasterTables, read_masters, read_sources, read_table
from starmill.retail.warehouse import DIM_DATE, prepare_warehouse_rows


def check_warehouse_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse constraints that the star schema would violate, with a count of violating rows for each.

    The date dimension is skipped because ``calendar_audit`` validates it against much stricter rules.
    """
    tables = prepare_warehouse_rows(build_star_schema(read_sources(spark, data_dir)))
    violations = {
        spec.name: count_violations(df, spec)
        for spec, df in tables.items()
        if spec != DIM_DATE
    }
    return union_with_label(violations, "table_name").filter(col("violations") > 0)


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with source sales by day. Unmatched IDs drop rows; duplicate master IDs cause fan-out.

    Fact row counts are derived from match counts, so the check stays cheap even when the join fan-out is large.
    """
    master_id_counts = count_master_ids(read_masters(spark, data_dir))
    sales = with_master_matches(
        read_table(spark, data_dir, "raw_sales"), master_id_counts
    )
    match_combinations = prod(
        col(f"{entity}_matches") for entity in MasterTables._fields
    )
    fact_rows_per_sale = when(col("order_datetime").isNull(), 0).otherwise(
        match_combinations
    )
    by_fan_out = sales.groupBy(sale_date(), fact_rows_per_sale.alias("fan_out")).agg(
        sale_rows(), total(net_amount()).alias("net")
    )
    row_count = col("sale_rows")
    fan_out = col("fan_out")
    net = col("net")
    daily_totals = by_fan_out.groupBy("sale_date").agg(
        F.sum(row_count).alias("source_rows"),
        F.sum(row_count * fan_out).alias("fact_rows"),
        F.sum(when(fan_out == 0, row_count).otherwise(0)).alias("dropped_rows"),
        F.sum(row_count * greatest(fan_out - 1, lit(0))).alias("extra_rows"),
        amount_or_zero(F.sum(net)).alias("source_net"),
        amount_or_zero(F.sum(net * fan_out)).alias("fact_net"),
    )
    return daily_totals.withColumn("passed", col("fact_rows") == col("source_rows"))


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dates in the manually maintained calendar as missing, conflicting, wrong or ok, with sale counts."""
    is_valid = holds(
        all_of(
            col(name) == value
            for name, value in calendar_attributes("keyed_date").items()
            if name != "date_key"
        )
    )
    calendar = read_table(spark, data_dir, "ref_calendar")
    calendar_stats = (
        calendar.groupBy(*calendar.columns)
        .count()
        .withColumn("keyed_date", date_from_key("date_key"))
        .groupBy("date_key")
        .agg(
            F.sum("count").alias("calendar_rows"),
            count("*").alias("variants"),
            every(is_valid).alias("is_right"),
        )
    )
    daily_sales = (
        read_table(spark, data_dir, "raw_sales")
        .filter(col("order_datetime").isNotNull())
        .groupBy(date_key("order_datetime").alias("date_key"))
        .agg(sale_rows())
    )
    status = (
        when(col("calendar_rows") == 0, "missing")
        .when(col("variants") > 1, "conflicting")
        .when(~col("is_right"), "wrong")
        .otherwise("ok")
    )
    daily_stats = calendar_stats.join(daily_sales, "date_key", "full").fillna(
        0, ["calendar_rows", "sale_rows"]
    )
    return daily_stats.select(
        "date_key", "calendar_rows", "sale_rows", status.alias("status")
    )
