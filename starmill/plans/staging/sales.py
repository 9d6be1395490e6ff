"""Standardisation, validation and deduplication of sales sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starmill.functions.text import normalize_code
from starmill.operators.dedup import keep_first
from starmill.operators.frames import union_by_name
from starmill.operators.linkage import unify_spellings
from starmill.operators.routing import Intake
from starmill.retail.sales import validate_sales
from starmill.retail.tables import SALES_SCHEMA, read_masters, read_table
from starmill.sources.versioned import VersionedTable
from starmill.sources.zones import resolve_zones

LABEL_COLUMNS = ("payment_type", "channel")


def stage_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage all sales with IDs trimmed and upper-cased, and labels normalised to their most frequent spelling.

    Loads from this table drop fewer sales for unmatched IDs, and reports do not split a channel by spelling variant.
    """
    sales = read_table(spark, data_dir, "raw_sales")
    for column in LABEL_COLUMNS:
        sales = unify_spellings(sales, column)
    staging_table = VersionedTable(
        spark, f"{resolve_zones(spark, root).staging}/standardised_sales"
    )
    staging_table.replace(
        sales.withColumns(
            {
                name: normalize_code(name)
                for name in SALES_SCHEMA.names
                if name.endswith("_id")
            }
        )
    )
    return staging_table.read()


def sales_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage valid sales and quarantine the rest, so orphans are not silently dropped. Return the quarantined rows."""
    intake = Intake.at(spark, f"{resolve_zones(spark, root).staging}/sales")
    intake.route(
        validate_sales(
            read_table(spark, data_dir, "raw_sales"), read_masters(spark, data_dir)
        ),
        is_good=col("reasons").isNull(),
        accepted_columns=SALES_SCHEMA.names,
        quarantine_columns=[*SALES_SCHEMA.names, "reasons"],
    )
    return intake.quarantine.read()


def sales_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export and the feed by ``sale_id``, preferring the exported row, then the first delivery."""
    sources = [
        read_table(spark, data_dir, "raw_sales"),
        read_table(spark, data_dir, "sales_feed").drop("received_at"),
    ]
    source_priority = [col("delivery_id").isNotNull(), "delivery_id"]
    dropped_rows = (count("*") - 1).alias("dropped_rows")
    return keep_first(
        union_by_name(sources), ["sale_id"], source_priority, summaries=[dropped_rows]
    )
