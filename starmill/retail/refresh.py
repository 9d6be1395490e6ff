"""Full refresh pipeline: extract the CSV sources, then build, validate and publish the star schema."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmill.concurrency import run_concurrently
from starmill.functions.parsing import ISO_ONLY, LocalFormats
from starmill.operators.dimensions import extend_calendar
from starmill.operators.frames import count_rows, union_with_label
from starmill.quality import checks
from starmill.quality.gate import QualityError, build_report
from starmill.retail.star import (
    Dimensions,
    StarSchema,
    build_checked_star_schema,
    get_rejected_star,
    row_weight,
)
from starmill.retail.tables import SCHEMAS, SOURCE_TABLES, Sources
from starmill.retail.warehouse import TABLES, create_daily_channel_view
from starmill.sources.csv_files import read_csv, write_csv
from starmill.sources.curated import CuratedZone, FileFormat
from starmill.sources.parquet import COMPACT_WRITE_OPTIONS
from starmill.sources.scratch import materialize
from starmill.sources.zones import Zones

logger = logging.getLogger(__name__)


def source_path(zones: Zones, source: str) -> str:
    """Return the path to a source's CSV file or directory of part files."""
    return f"{zones.reference if source == 'calendar' else zones.raw}/{source}.csv"


def extract(
    spark: SparkSession, root: str, formats: LocalFormats = ISO_ONLY
) -> Sources:
    """Read the four raw sources and the calendar under ``root``. See ``read_csv`` for error conditions."""
    tasks = {
        source: partial(
            read_csv,
            spark,
            source_path(Zones(root), source),
            SCHEMAS[table],
            formats=formats,
        )
        for source, table in SOURCE_TABLES.items()
    }
    return Sources(**run_concurrently(spark, tasks))


def stage(sources: Sources) -> Sources:
    """Stage typed copies of the sources in scratch storage, so the build's repeated reads do not reparse the CSV."""
    tasks = {
        source: partial(materialize, df, options=COMPACT_WRITE_OPTIONS)
        for source, df in sources._asdict().items()
    }
    return Sources(**run_concurrently(sources.sales.sparkSession, tasks))


def export_sources(sources: Sources, root: str, compression: str = "none") -> None:
    """Write the sources under a new root as optionally compressed CSV files, in the layout ``extract`` expects."""
    tasks = {
        source: partial(write_csv, df, source_path(Zones(root), source), compression)
        for source, df in sources._asdict().items()
    }
    run_concurrently(sources.sales.sparkSession, tasks)


def full_refresh(
    spark: SparkSession,
    root: str,
    *,
    sources: Sources | None = None,
    file_format: FileFormat = "csv",
    formats: LocalFormats = ISO_ONLY,
    schema: str | None = None,
    on_written: Callable[[list[str]], None] | None = None,
) -> StarSchema:
    """Rebuild the star schema and publish it to the curated zone under ``root``.

    All five tables are published atomically after the last one is written. If a check fails or the run is
    interrupted, the previously published version stays current. To recover, rerun the refresh.

    Args:
        spark: The Spark session.
        root: The root directory of the data zones.
        sources: Tables to use instead of the CSV files under ``root``.
        file_format: The output file format.
        formats: Timestamp and currency formats accepted in the CSV files, in addition to ISO.
        schema: The catalog schema in which to register the tables and the reporting view. See ``CuratedZone``.
        on_written: Callback that receives the names of the tables written so far. Called after the dimensions are
            written and again after the fact table.

    Raises:
        QualityError: One or more checks failed; nothing was written to the curated zone.
    """
    star = build_checked_star_schema(sources or stage(extract(spark, root, formats)))
    zone = CuratedZone(spark, Zones(root).curated, schema)
    written = {}
    for table_names in (Dimensions._fields, ["fact_sales"]):
        written |= zone.write(
            {name: getattr(star, name) for name in table_names}, file_format
        )
        if on_written:
            on_written(list(written))
    zone.release(written)
    create_daily_channel_view(spark, zone.namespace())
    return star


def read_published(spark: SparkSession, root: str) -> StarSchema:
    """Read the currently published star schema from the curated zone under ``root``."""
    zone = CuratedZone(spark, Zones(root).curated)
    return StarSchema(**zone.read_together(StarSchema._fields))


def acceptance_report(star: StarSchema, sources: Sources) -> DataFrame:
    """Report non-blocking checks per table: expected columns, source-to-target row counts and row-level rules."""
    source_dfs = StarSchema(
        sources.customers,
        sources.products,
        sources.stores,
        extend_calendar(sources.calendar, sources.sales, "order_datetime"),
        sources.sales,
    )
    rules = {
        "dim_customer": {"name_has_space": col("full_name").contains(" ")},
        "fact_sales": {"gross_at_least_net": col("gross_amount") >= col("net_amount")},
    }
    reports = {}
    for spec, df, source_df in zip(TABLES, star, source_dfs, strict=True):
        results = [
            checks.column_set(df, [column.name for column in spec.columns]),
            checks.row_count(df, source_df),
        ]
        if spec.name in rules:
            results.append(checks.row_rules(df, rules[spec.name]))
        reports[spec.name] = build_report(results).drop("check_no")
    return union_with_label(reports, "table_name")


def audited_refresh(
    spark: SparkSession,
    root: str,
    *,
    sources: Sources | None = None,
    file_format: FileFormat = "csv",
) -> DataFrame:
    """Run a full refresh and return audit log records, logging any ``QualityError`` instead of raising it.

    Returns one row per table with ``built_rows``, whether the run was ``accepted``, and ``published_rows``, the
    row count in the curated zone after the run.
    """
    try:
        built, accepted = (
            full_refresh(
                spark, root, sources=sources, file_format=file_format
            )._asdict(),
            True,
        )
    except QualityError as error:
        logger.error("The quality gate refused the refresh of %s: %s", root, error)
        built, accepted = get_rejected_star(error)._asdict(), False
    zone = CuratedZone(spark, Zones(root).curated)
    published = {
        name: zone.read(name) if name in zone.paths() else built[name].limit(0)
        for name in built
    }
    built_counts = {
        name: df.agg(F.sum(row_weight(df)).alias("built_rows"))
        for name, df in built.items()
    }
    return (
        union_with_label(built_counts, "table_name")
        .fillna(0)
        .withColumn("accepted", lit(accepted))
        .join(count_rows(published, "published_rows"), "table_name")
    )
