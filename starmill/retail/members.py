"""Recency, frequency and monetary (RFM) metrics for loyalty members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_date

from starmill.functions.conditions import all_not_null
from starmill.functions.money import net_amount, amount_or_zero, total
from starmill.retail.sales import is_member, sale_date
from starmill.sources.scratch import materialize


def member_activity(sales: DataFrame) -> DataFrame:
    """Compute RFM metrics per loyalty member, ignoring sales with a null ``order_datetime``.

    ``recency_days`` is the number of days from the member's last sale to the latest sale overall, ``frequency``
    counts the member's distinct sale dates, and ``monetary`` is their net revenue.
    """
    customer_metrics = materialize(
        sales.filter(all_not_null("order_datetime"))
        .groupBy("customer_id", sale_date())
        .agg(total(net_amount()).alias("net"))
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_date"),
            count("*").alias("frequency"),
            amount_or_zero(F.sum("net")).alias("monetary"),
        )
    )
    (latest_epoch_day,) = customer_metrics.agg(unix_date(F.max("last_date"))).first()
    recency = (lit(latest_epoch_day).cast("int") - unix_date("last_date")).alias(
        "recency_days"
    )
    return customer_metrics.filter(is_member()).select(
        "customer_id", recency, "frequency", "monetary"
    )
