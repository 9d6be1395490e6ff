"""Sales business rules shared across jobs: loyalty membership, reporting aggregates and orphan detection."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmill.concurrency import run_concurrently
from starmill.functions.conditions import any_of, concat_matching_labels
from starmill.functions.dates import date_key, date_of, month_start
from starmill.functions.money import net_amount, total
from starmill.operators.dimensions import register_members
from starmill.operators.joins import (
    fits_broadcast,
    lookup_each,
    flag_matching_keys,
    materialize_if_large,
    unmatched_groups,
)
from starmill.retail.tables import LOOKUP_ORDER, MasterTables
from starmill.sources.versioned import VersionedTable

# Placeholder customer id for sales without a loyalty card.
WALK_IN_CUSTOMER = "C000000000"
# Composite key shared by all line items of an order.
ORDER_KEY = ("store_id", "customer_id", "order_datetime")


def is_member() -> Column:
    """Return a predicate that is true for sales to loyalty members."""
    return col("customer_id") != WALK_IN_CUSTOMER


def sale_date() -> Column:
    """Return the date of the sale."""
    return date_of("order_datetime").alias("sale_date")


def sale_month() -> Column:
    """Return the first day of the sale's month."""
    return month_start("order_datetime").alias("month_start")


def sale_rows() -> Column:
    """Return an aggregate expression for the number of sales."""
    return count("*").alias("sale_rows")


def sale_period() -> tuple[Column, Column]:
    """Return aggregate expressions for the first and last sale timestamps."""
    return F.min("order_datetime").alias("first_sale"), F.max("order_datetime").alias(
        "last_sale"
    )


def total_quantity() -> Column:
    """Return an aggregate expression for total units sold."""
    return F.sum("quantity").alias("total_quantity")


def total_net_amount() -> Column:
    """Return an aggregate expression for net revenue, computed from the source sales columns."""
    return total(net_amount()).alias("total_net_amount")


def daily_channel_totals(sales: DataFrame) -> DataFrame:
    """Aggregate net revenue, units and transactions by date and channel.

    Ignores sales with a null ``order_datetime``. Supports both batch and streaming DataFrames.
    """
    return (
        sales.filter(col("order_datetime").isNotNull())
        .groupBy(sale_date(), "channel")
        .agg(total_net_amount(), total_quantity(), count("*").alias("transactions"))
    )


def count_master_ids(masters: MasterTables) -> MasterTables:
    """Count the rows per distinct id in each master table."""
    return MasterTables._make(
        materialize_if_large(
            df.groupBy(f"{entity}_id").agg(count("*").alias(f"{entity}_matches"))
        )
        for entity, df in masters._asdict().items()
    )


def with_master_matches(sales: DataFrame, id_counts: MasterTables) -> DataFrame:
    """Add ``customer_matches``, ``product_matches`` and ``store_matches`` from ``count_master_ids``.

    Counts are 0 for null or unmatched ids. The joins never drop or duplicate sales rows.
    """
    return _look_up_ids(sales, id_counts).fillna(
        0, [f"{entity}_matches" for entity in MasterTables._fields]
    )


def is_orphan() -> Column:
    """Return a predicate for sales with a null or unmatched foreign key. Apply after ``with_master_matches``."""
    return any_of(col(f"{entity}_matches") == 0 for entity in MasterTables._fields)


def validate_sales(sales: DataFrame, masters: MasterTables) -> DataFrame:
    """Add a ``reasons`` column with each sale's rejection reasons, or null if the sale is valid."""
    id_counts = count_master_ids(masters)
    lookups = {f"{entity}_id": getattr(id_counts, entity) for entity in LOOKUP_ORDER}
    flagged = sales
    unmatched_flags = {
        entity: col(f"{entity}_matches").isNull() for entity in MasterTables._fields
    }
    if not fits_broadcast(id_counts.customer):
        # Unmatched customer ids are far fewer than matched ones, so joining against them avoids shuffling most sales.
        unmatched_ids = unmatched_groups(
            sales.select("customer_id").distinct(),
            lookups.pop("customer_id"),
            "customer_id",
        )
        flagged, unmatched_flags["customer"] = flag_matching_keys(
            sales, unmatched_ids, "_is_stranger"
        ), col("_is_stranger")
    return lookup_each(flagged, lookups, "left", skewed_like=sales).select(
        *sales.columns, _rejection_reasons(unmatched_flags)
    )


def assign_surrogate_keys(masters: MasterTables, base_path: str) -> MasterTables:
    """Map each master table's distinct ids to surrogate keys, persisted under ``base_path`` to keep them stable."""
    spark = masters.customer.sparkSession

    def register_keys(entity: str) -> DataFrame:
        key_table = VersionedTable(spark, f"{base_path}/{entity}")
        return register_members(
            key_table, getattr(masters, entity), f"{entity}_id", f"{entity}_sk"
        )

    return MasterTables(
        **run_concurrently(
            spark,
            {entity: partial(register_keys, entity) for entity in MasterTables._fields},
        )
    )


def with_dimension_keys(sales: DataFrame, dimension_keys: MasterTables) -> DataFrame:
    """Add keys from ``assign_surrogate_keys``, ``date_key``, ``net_amount`` and ``reasons`` (see ``validate_sales``)."""
    unmatched_flags = {
        entity: col(f"{entity}_sk").isNull() for entity in MasterTables._fields
    }
    return _look_up_ids(sales, dimension_keys).select(
        "*",
        date_key("order_datetime").alias("date_key"),
        net_amount().alias("net_amount"),
        _rejection_reasons(unmatched_flags),
    )


def _look_up_ids(sales: DataFrame, lookups: MasterTables) -> DataFrame:
    return lookup_each(
        sales,
        {f"{entity}_id": getattr(lookups, entity) for entity in LOOKUP_ORDER},
        "left",
    )


def _rejection_reasons(unmatched_flags: Mapping[str, Column]) -> Column:
    violations = {
        f"no_{name}": col(name).isNull() for name in ("sale_id", "order_datetime")
    }
    violations |= {
        f"unknown_{entity}": is_unmatched
        for entity, is_unmatched in unmatched_flags.items()
    }
    return concat_matching_labels(violations).alias("reasons")
