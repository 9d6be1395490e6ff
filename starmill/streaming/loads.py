"""Streaming loads for the fact table, the current sales table and the customer dimension."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from starmill.operators.merge import MergedTable
from starmill.operators.routing import Intake
from starmill.retail.incremental import (
    INCREMENTAL_FACT_COLUMNS,
    build_customer_upserts,
    merge_deliveries,
)
from starmill.retail.sales import with_dimension_keys
from starmill.retail.tables import MasterTables
from starmill.streaming.batches import for_each_batch, for_each_new_delivery


def load_fact(
    feed: DataFrame, dimension_keys: MasterTables, fact: Intake, checkpoint: str
) -> DataStreamWriter:
    """Append each delivery exactly once to the fact table, or quarantine it with its rejection reasons.

    Fact rows carry the surrogate keys from ``assign_surrogate_keys``.
    """

    def load_batch(deliveries: DataFrame, batch_id: int) -> None:
        fact.route(
            with_dimension_keys(deliveries, dimension_keys),
            is_good=col("reasons").isNull(),
            accepted_columns=["delivery_id", *INCREMENTAL_FACT_COLUMNS],
            quarantine_columns=[*feed.columns, "reasons"],
            batch_id=batch_id,
        )

    return for_each_new_delivery(feed, checkpoint, load_batch)


def upsert_sales(
    feed: DataFrame, current_sales: MergedTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert the latest version of each sale. Older deliveries that arrive out of order are ignored."""
    return for_each_batch(feed, checkpoint, partial(merge_deliveries, current_sales))


def upsert_customers(
    updates: DataFrame, dimension: MergedTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert customer updates into the ``live_customers_at`` dimension. Surrogate keys never change once assigned."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not dimension.holds_batch(batch_id):
            dimension.merge(
                build_customer_upserts(dimension.read(), batch_df), batch_id
            )

    return for_each_batch(updates, checkpoint, merge_batch)
