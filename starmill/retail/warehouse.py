"""Load the star schema into typed catalog tables and create the reporting view."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.concurrency import run_concurrently
from starmill.quality import checks
from starmill.quality.constraints import ColumnSpec, TableSpec, split_by_constraints
from starmill.quality.gate import enforce
from starmill.retail.star import StarSchema
from starmill.sources.catalog import Namespace

DAILY_CHANNEL_VIEW = "vw_sales_daily_channel"

_UNSIGNED_BYTE_RANGE = (0, 255)
_SHORT_RANGE = (-32768, 32767)
_AMOUNT_RANGE = (Decimal("-9999999999.99"), Decimal("9999999999.99"))

# Column types and constraints for the five warehouse tables.
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    primary_key="customer_sk",
    columns=(
        ColumnSpec("customer_sk", "bigint", required=True),
        ColumnSpec("customer_code", "string", required=True, max_length=10),
        ColumnSpec("full_name", "string", required=True, max_length=120),
        ColumnSpec("email", "string", max_length=150),
        ColumnSpec("city", "string", max_length=60),
        ColumnSpec("state", "string", max_length=2),
        ColumnSpec("loyalty_tier", "string", max_length=20),
        ColumnSpec("signup_date", "date"),
    ),
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    primary_key="product_sk",
    columns=(
        ColumnSpec("product_sk", "bigint", required=True),
        ColumnSpec("product_code", "string", required=True, max_length=10),
        ColumnSpec("product_name", "string", required=True, max_length=120),
        ColumnSpec("category", "string", max_length=60),
        ColumnSpec("sub_category", "string", max_length=60),
        ColumnSpec("brand", "string", max_length=60),
        ColumnSpec("unit_cost", "decimal(10,2)"),
        ColumnSpec("premium_flag", "boolean", required=True, default="false"),
    ),
)
DIM_STORE = TableSpec(
    "dim_store",
    primary_key="store_sk",
    columns=(
        ColumnSpec("store_sk", "bigint", required=True),
        ColumnSpec("store_code", "string", required=True, max_length=10),
        ColumnSpec("store_name", "string", required=True, max_length=120),
        ColumnSpec("city", "string", max_length=60),
        ColumnSpec("state", "string", max_length=2),
        ColumnSpec("region", "string", max_length=30),
        ColumnSpec("store_format", "string", max_length=40),
        ColumnSpec("opening_date", "date"),
    ),
)
DIM_DATE = TableSpec(
    "dim_date",
    primary_key="date_sk",
    columns=(
        ColumnSpec("date_sk", "bigint", required=True),
        ColumnSpec("date_key", "int", required=True),
        ColumnSpec("full_date", "date", required=True),
        ColumnSpec("day", "smallint", required=True, limits=_UNSIGNED_BYTE_RANGE),
        ColumnSpec("month", "smallint", required=True, limits=_UNSIGNED_BYTE_RANGE),
        ColumnSpec("month_name", "string", required=True, max_length=20),
        ColumnSpec("quarter", "smallint", required=True, limits=_UNSIGNED_BYTE_RANGE),
        ColumnSpec("year", "smallint", required=True, limits=_SHORT_RANGE),
        ColumnSpec("is_weekend", "tinyint", required=True, limits=(0, 1)),
    ),
)
FACT_SALES = TableSpec(
    "fact_sales",
    primary_key="sale_sk",
    columns=(
        ColumnSpec("sale_sk", "bigint", required=True),
        ColumnSpec("sale_id", "string"),
        ColumnSpec("date_sk", "bigint", required=True),
        ColumnSpec("store_sk", "bigint", required=True),
        ColumnSpec("product_sk", "bigint", required=True),
        ColumnSpec("customer_sk", "bigint", required=True),
        ColumnSpec("order_datetime", "timestamp_ntz", required=True),
        ColumnSpec("quantity", "int", required=True),
        ColumnSpec("unit_price", "decimal(10,2)", required=True),
        ColumnSpec("discount", "decimal(10,2)", required=True),
        # An exact amount is null only if one of the three columns above is null, which their constraints report.
        ColumnSpec("gross_amount", "decimal(12,2)", limits=_AMOUNT_RANGE),
        ColumnSpec("net_amount", "decimal(12,2)", limits=_AMOUNT_RANGE),
        ColumnSpec("payment_type", "string", max_length=40),
        ColumnSpec("channel", "string", max_length=40),
    ),
    distribution_key="store_sk",
)
TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, DIM_DATE, FACT_SALES)

# Pre-aggregate the fact table before the join. Its keys are unique, so COUNT(*) replaces a distinct count.
_DAILY_CHANNEL_QUERY = """
    SELECT
        dates.full_date,
        days.channel,
        CAST(SUM(days.net_amount) AS DECIMAL(38, 2)) AS total_net_amount,
        SUM(days.quantity) AS total_quantity,
        SUM(days.transactions) AS transactions
    FROM (
        SELECT date_sk, channel, SUM(net_amount) AS net_amount, SUM(quantity) AS quantity, COUNT(*) AS transactions
        FROM {fact_sales}
        GROUP BY date_sk, channel
    ) AS days
    JOIN {dim_date} AS dates USING (date_sk)
    GROUP BY dates.full_date, days.channel
"""


def prepare_warehouse_rows(star: StarSchema) -> dict[TableSpec, DataFrame]:
    """Return each warehouse table's input rows. Amounts use full precision, so overflows fail the range check."""
    gross_amount = col("quantity") * col("unit_price")
    fact_df = star.fact_sales.withColumns(
        {"gross_amount": gross_amount, "net_amount": gross_amount - col("discount")}
    )
    return {
        spec: getattr(star._replace(fact_sales=fact_df), spec.name) for spec in TABLES
    }


def load_warehouse(star: StarSchema, namespace: Namespace) -> dict[str, DataFrame]:
    """Create the tables and view if needed, and overwrite each table with the rows that satisfy its constraints.

    Returns each table's rejected rows with their reasons. Rejecting a dimension row does not reject its sales.
    Duplicate primary keys cannot be attributed to one row, so they raise a ``QualityError`` before anything is loaded.
    """
    enforce(
        checks.unique_by_bitmap(getattr(star, spec.name), spec.primary_key)
        for spec in TABLES
    )
    load_tasks, rejected_by_table = {}, {}
    for spec, df in prepare_warehouse_rows(star).items():
        valid_df, rejected_by_table[spec.name] = split_by_constraints(df, spec)
        load_tasks[spec.name] = partial(namespace.load, spec, valid_df)
    run_concurrently(namespace.spark, load_tasks)
    create_daily_channel_view(namespace.spark, namespace)
    return rejected_by_table


def create_daily_channel_view(
    spark: SparkSession, namespace: Namespace | None = None
) -> None:
    """Create or replace the view over ``fact_sales`` and ``dim_date``. Without a namespace, the view is temporary."""
    view_type, qualify = (
        ("VIEW", namespace.qualified) if namespace else ("TEMPORARY VIEW", str)
    )
    query = _DAILY_CHANNEL_QUERY.format(
        fact_sales=qualify("fact_sales"), dim_date=qualify("dim_date")
    )
    spark.sql(f"CREATE OR REPLACE {view_type} {qualify(DAILY_CHANNEL_VIEW)} AS {query}")
