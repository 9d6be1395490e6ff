"""Customer identity resolution and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    lower,
    min_by,
    struct,
    trim,
    unix_date,
    when,
)

from starmill.functions.conditions import all_not_null
from starmill.functions.text import empty_to_null, full_name
from starmill.operators.graph import connected_components
from starmill.operators.joins import lookup
from starmill.operators.keys import add_surrogate_key
from starmill.operators.linkage import link_exact_matches
from starmill.retail.tables import CUSTOMERS_SCHEMA
from starmill.sources.scratch import materialize, materialize_with_cleanup


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Return each distinct ``customer_id`` with its ``cluster_id`` (the cluster's smallest id) and ``cluster_size``.

    Ids are linked when they match on email, or on name and city, ignoring case and leading or trailing spaces.
    """
    customers = customers.filter(all_not_null("customer_id"))
    email, *name_and_city = (
        empty_to_null(lower(trim(name)))
        for name in ("email", "first_name", "last_name", "city")
    )
    email_key = when(email.contains("@"), array(email))
    name_key = when(all_not_null(*name_and_city), array(*name_and_city))
    match_keys = customers.select(
        "customer_id", explode(array(email_key, name_key)).alias("trait")
    )
    edges = link_exact_matches(match_keys, "customer_id", ["trait"])
    clusters = connected_components(edges).withColumnRenamed("node", "customer_id")
    return (
        customers.select("customer_id")
        .distinct()
        .join(clusters, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def merge_duplicate_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a dimension with one golden record per person, and a mapping from ``customer_id`` to ``customer_sk``.

    Each attribute comes from the latest registration where it is non-empty. The state comes from the same record
    as the city, and the earliest sign-up date is kept. All survivorship rules are aggregates, so a cluster can have
    any number of rows.
    """
    clusters = materialize_with_cleanup(
        customers.sparkSession, lambda: identity_clusters(customers)
    )
    sort_order = [-unix_date("signup_date"), *map(col, CUSTOMERS_SCHEMA.names)]
    newest_first = struct(
        *(part for column in sort_order for part in (column.isNull(), column))
    )

    def get_latest_non_empty(
        value: Column, required_col: Column | None = None
    ) -> Column:
        return min_by(
            value,
            when((value if required_col is None else required_col) != "", newest_first),
        )

    golden_records = (
        lookup(customers, clusters, ["customer_id"])
        .groupBy(col("cluster_id").alias("customer_code"))
        .agg(
            get_latest_non_empty(full_name()).alias("full_name"),
            get_latest_non_empty(col("email")).alias("email"),
            get_latest_non_empty(col("city")).alias("city"),
            get_latest_non_empty(col("state"), col("city")).alias("state"),
            get_latest_non_empty(col("loyalty_tier")).alias("loyalty_tier"),
            F.min("signup_date").alias("signup_date"),
            F.max("cluster_size").alias("merged_ids"),
        )
    )
    dimension = add_surrogate_key(golden_records, "customer_sk", ["customer_code"])
    cluster_keys = dimension.select(
        col("customer_code").alias("cluster_id"), "customer_sk"
    )
    return dimension, materialize(
        lookup(clusters, cluster_keys, ["cluster_id"]).select(
            "customer_id", "customer_sk"
        )
    )
