"""Build and validate the star schema: a sales fact table and four dimensions."""

from collections.abc import Callable, Sequence
from functools import partial
from math import prod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct

from starmill.concurrency import run_concurrently
from starmill.functions import ColumnOrName
from starmill.functions.conditions import at_least
from starmill.functions.money import gross_amount, net_amount
from starmill.functions.text import full_name
from starmill.operators.dimensions import (
    build_date_dimension,
    build_dimension,
    resolve_date_key,
    star_join,
)
from starmill.operators.frames import alias_columns, explode_records, union_by_name
from starmill.operators.joins import (
    lookup_bucket_count,
    lookup_each,
    materialize_if_large,
    salt_column,
    store_for_lookup,
)
from starmill.operators.keys import add_surrogate_key
from starmill.quality import checks
from starmill.quality.gate import QualityError, enforce, build_report
from starmill.retail.tables import LOOKUP_ORDER, Sources
from starmill.sources.scratch import materialize, materialize_compactly

# Minimum unit cost (inclusive) of a premium product.
PREMIUM_COST_THRESHOLD = 9
# The number of fact rows that each row of a collapsed fact table represents.
ROW_WEIGHT_COLUMN = "copies"
LAST_KEYS = "last_keys"
COLLAPSED_FACT = "folded_fact_sales"

_FACT_KEY_COLUMNS = (
    "sale_id",
    "date_sk",
    "store_sk",
    "product_sk",
    "customer_sk",
    "order_datetime",
)
_FACT_MEASURES = ("quantity", "unit_price", "discount")
_FACT_ATTRIBUTES = ("payment_type", "channel")


class Dimensions(NamedTuple):
    """The four dimension tables."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_date: DataFrame


class StarSchema(NamedTuple):
    """The dimension and fact tables, with fields matching their published names."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame


def customer_columns() -> dict[str, ColumnOrName]:
    """Return the source expression for each customer dimension column."""
    return {
        "customer_code": "customer_id",
        "full_name": full_name(),
        **_passthrough_columns("email", "city", "state", "loyalty_tier", "signup_date"),
    }


def amount_columns() -> dict[str, Column]:
    """Return the expressions that derive gross and net amounts from the fact measures."""
    return {"gross_amount": gross_amount(), "net_amount": net_amount()}


def build_dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, with a surrogate key and full name for each source row."""
    return build_dimension(customers, "customer_sk", customer_columns())


def build_dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension, with a surrogate key and cost-based premium flag for each source row."""
    columns = {
        "product_code": "product_id",
        **_passthrough_columns(
            "product_name", "category", "sub_category", "brand", "unit_cost"
        ),
        "premium_flag": at_least("unit_cost", PREMIUM_COST_THRESHOLD),
    }
    return build_dimension(products, "product_sk", columns)


def build_dim_store(stores: DataFrame) -> DataFrame:
    """Build the store dimension, with a surrogate key for each source row."""
    columns = {
        "store_code": "store_id",
        **_passthrough_columns(
            "store_name", "city", "state", "region", "store_format", "opening_date"
        ),
    }
    return build_dimension(stores, "store_sk", columns)


def build_dim_date(calendar: DataFrame, sales: DataFrame) -> DataFrame:
    """Build the date dimension from the calendar and all sale dates, including sales excluded from the fact table."""
    return build_date_dimension(calendar, sales, "order_datetime")


def build_dimensions(sources: Sources) -> Dimensions:
    """Build all four dimensions concurrently."""
    tasks = {
        "dim_customer": lambda: build_dim_customer(sources.customers),
        "dim_product": lambda: build_dim_product(sources.products),
        "dim_store": lambda: build_dim_store(sources.stores),
        "dim_date": lambda: build_dim_date(sources.calendar, sources.sales),
    }
    return Dimensions(**run_concurrently(sources.sales.sparkSession, tasks))


def fact_rows(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the fact rows without ``sale_sk``, so reports can skip the sort needed to assign it."""
    return _with_amounts(_resolve_keys(sales, dimensions))


def build_fact_sales(
    sales: DataFrame, dimensions: Dimensions, *, by_customer: bool = False
) -> DataFrame:
    """Build the fact table, with one row and surrogate key per sale and matching combination of dimension rows.

    Undated and orphan sales are dropped. By default, rows are materialized in key order for publishing. With
    ``by_customer``, ``flatten`` does not have to rewrite them when the customer dimension is too large to broadcast,
    but they then include a salt column for that join.
    """
    resolved_df = _resolve_keys(sales, dimensions, in_buckets=True)
    materialize_fn = materialize_compactly
    if by_customer:
        materialize_fn = store_for_lookup(
            dimensions.dim_customer, "customer_sk", skewed_like=resolved_df
        )
    return _with_amounts(
        add_surrogate_key(
            resolved_df, "sale_sk", resolved_df.columns, store=materialize_fn
        )
    )


def build_folded_fact(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build a validation-only fact table, with a null ``sale_sk`` and each sale's rows collapsed into the first.

    Duplicate master IDs cause join fan-out, which is quadratic if a high-volume customer is duplicated. Counting those
    rows in ``ROW_WEIGHT_COLUMN`` instead of generating them lets the quality gate reject such input at the cost of a
    normal run. The surrogate keys for an ID are consecutive, so each row represents all key combinations from its own
    keys through its ``LAST_KEYS``.
    """

    def build_key_ranges(entity: str) -> DataFrame:
        # Store the offset to the last key: it is almost always 0, so it compresses far better than the key itself.
        key = f"{entity}_sk"
        key_range = struct(
            F.min(key).alias("first"), (F.max(key) - F.min(key)).alias("further")
        )
        return (
            getattr(dimensions, f"dim_{entity}")
            .groupBy(f"{entity}_code")
            .agg(key_range.alias(key))
        )

    collapsed_dims = dimensions._replace(
        **{
            f"dim_{entity}": materialize_if_large(build_key_ranges(entity))
            for entity in LOOKUP_ORDER
        }
    )
    resolved_df = _resolve_keys(sales, collapsed_dims, in_buckets=True)
    # A bucketed lookup has already materialized the sales and joins them without a shuffle.
    materialized_df = (
        resolved_df
        if lookup_bucket_count(collapsed_dims.dim_customer)
        else materialize_compactly(resolved_df)
    )
    key_ranges = {f"{entity}_sk": col(f"{entity}_sk") for entity in LOOKUP_ORDER}
    last_keys = [
        (key_range["first"] + key_range["further"]).alias(key)
        for key, key_range in key_ranges.items()
    ]
    derived_columns = {key: key_range["first"] for key, key_range in key_ranges.items()}
    derived_columns[ROW_WEIGHT_COLUMN] = prod(
        key_range["further"] + 1 for key_range in key_ranges.values()
    )
    derived_columns[LAST_KEYS] = struct("date_sk", *last_keys)
    return _with_amounts(
        materialized_df.withColumns(derived_columns).select(
            lit(None).cast("long").alias("sale_sk"), "*"
        )
    )


def row_weight(df: DataFrame) -> Column:
    """Return the number of rows that each row represents: 1, except in a collapsed fact table."""
    return col(ROW_WEIGHT_COLUMN) if ROW_WEIGHT_COLUMN in df.columns else lit(1)


def build_star_schema(sources: Sources) -> StarSchema:
    """Build the star schema without validating it.

    The tables are materialized in scratch space, so later checks see the same data that gets published.
    """
    dimensions = build_dimensions(sources)
    return StarSchema(*dimensions, build_fact_sales(sources.sales, dimensions))


def standard_checks(star: StarSchema) -> list[DataFrame]:
    """Return the nine standard checks, covering unique natural keys, non-null fact keys and referential integrity."""
    return [
        checks.unique(star.dim_customer, ["customer_code"]),
        checks.unique(star.dim_product, ["product_code"]),
        checks.unique(star.dim_store, ["store_code"]),
        checks.unique(star.dim_date, ["date_key"]),
        checks.not_null(
            star.fact_sales, _FACT_KEY_COLUMNS, weight=row_weight(star.fact_sales)
        ),
        *_foreign_key_checks(star),
    ]


def quality_report(sources: Sources) -> DataFrame:
    """Build the star schema and report the results of the standard checks, as a dry run of the quality gate."""
    return build_report(
        standard_checks(_build_for_validation(sources, build_fact_sales))
    )


def build_checked_star_schema(
    sources: Sources, *, by_customer: bool = False
) -> StarSchema:
    """Build and validate the star schema. On failure, raise a ``QualityError`` with all failed checks and the tables.

    The date lookup drops undated sales before the standard checks see them, so the source is also checked for null
    dates. Duplicate master IDs always fail validation. The remaining checks then run on the collapsed fact table,
    which is attached to the error as ``folded_fact_sales``. ``by_customer`` optimizes the fact table's layout for
    ``flatten``; see ``build_fact_sales``.
    """
    star = _build_for_validation(
        sources, partial(build_fact_sales, by_customer=by_customer)
    )
    tables = star._asdict()
    if ROW_WEIGHT_COLUMN in star.fact_sales.columns:
        tables[COLLAPSED_FACT] = tables.pop("fact_sales")
    enforce(
        [*standard_checks(star), checks.not_null(sources.sales, ["order_datetime"])],
        tables=tables,
    )
    return star


def get_rejected_star(error: QualityError) -> StarSchema:
    """Return the rejected star schema. The fact table may be collapsed, so count its rows with ``row_weight``."""
    return StarSchema._make(error.tables.values())


def flatten(star: StarSchema, columns: Sequence[str]) -> DataFrame:
    """Join the fact table to its dimensions, pruning unneeded columns from each table before the joins."""
    pruned_dims = {
        key: dim_df.select(
            key, *(name for name in dim_df.columns if name in columns and name != key)
        )
        for key, dim_df in dimensions_by_key(star).items()
    }
    required_columns = {*columns, *pruned_dims, *map(salt_column, pruned_dims)}
    fact_df = star.fact_sales.select(
        *(name for name in star.fact_sales.columns if name in required_columns)
    )
    return star_join(fact_df, pruned_dims, in_buckets=True).select(*columns)


def dimensions_by_key(star: StarSchema) -> dict[str, DataFrame]:
    """Map each foreign key column of the fact table to its dimension."""
    return {
        f"{entity}_sk": getattr(star, f"dim_{entity}")
        for entity in ("customer", "product", "store", "date")
    }


def _passthrough_columns(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _build_for_validation(
    sources: Sources, build_full_fact: Callable[[DataFrame, Dimensions], DataFrame]
) -> StarSchema:
    tasks = {
        "dimensions": lambda: build_dimensions(sources),
        "ids_repeat": lambda: _has_duplicate_master_ids(sources),
    }
    dimensions, has_duplicate_ids = run_concurrently(
        sources.sales.sparkSession, tasks
    ).values()
    build_fact = build_folded_fact if has_duplicate_ids else build_full_fact
    return StarSchema(*dimensions, build_fact(sources.sales, dimensions))


def _foreign_key_checks(star: StarSchema) -> list[DataFrame]:
    """Check all four foreign keys in a single scan. For a collapsed fact table, check every key in each range."""
    fact_df = star.fact_sales
    dimensions = dimensions_by_key(star)
    if ROW_WEIGHT_COLUMN not in fact_df.columns:
        results_df = materialize(
            checks.foreign_keys(
                fact_df, {key: (dim_df, key) for key, dim_df in dimensions.items()}
            )
        )
        return [
            results_df.filter(col("check_name").startswith(f"fk:{key}->"))
            for key in dimensions
        ]

    range_records = (
        {"key": lit(key), "first": key, "further": col(LAST_KEYS)[key] - col(key)}
        for key in dimensions
    )
    ranges_df = materialize_compactly(
        fact_df.select(explode_records(range_records)).distinct()
    )

    def explode_key_ranges(key: str) -> DataFrame:
        key_values = sequence("first", col("first") + col("further"))
        return ranges_df.filter(col("key") == key).select(
            explode(key_values).alias(key)
        )

    return [
        checks.foreign_key(explode_key_ranges(key), key, dim_df)
        for key, dim_df in dimensions.items()
    ]


def _has_duplicate_master_ids(sources: Sources) -> bool:
    masters = {
        "customer_id": sources.customers,
        "product_id": sources.products,
        "store_id": sources.stores,
    }
    counts_df = union_by_name(df.groupBy(key).count() for key, df in masters.items())
    return not counts_df.filter(col("count") > 1).isEmpty()


def _resolve_keys(
    sales: DataFrame, dimensions: Dimensions, *, in_buckets: bool = False
) -> DataFrame:
    key_lookups = {
        f"{entity}_id": getattr(dimensions, f"dim_{entity}").selectExpr(
            f"{entity}_code AS {entity}_id", f"{entity}_sk"
        )
        for entity in LOOKUP_ORDER
    }
    with_date_key_df = resolve_date_key(sales, "order_datetime", dimensions.dim_date)
    resolved_df = lookup_each(
        with_date_key_df, key_lookups, skewed_like=sales, in_buckets=in_buckets
    )
    return resolved_df.select(*_FACT_KEY_COLUMNS, *_FACT_MEASURES, *_FACT_ATTRIBUTES)


def _with_amounts(rows: DataFrame) -> DataFrame:
    """Add the amount columns. They are derived last to keep them out of the sort and the scratch table."""
    leading_columns = [name for name in rows.columns if name not in _FACT_ATTRIBUTES]
    return rows.select(
        *leading_columns, *alias_columns(amount_columns()), *_FACT_ATTRIBUTES
    )
