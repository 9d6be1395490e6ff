"""When the customer table is too large to broadcast, jobs return the same rows and shuffle full sales rows only as needed."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from starmill.plans import get_reference_sql
from starmill.plans.etl import lake, warehouse
from starmill.plans.incremental.sales import sales_upsert
from starmill.plans.star.model import star_schema_transform
from starmill.quality.gate import build_report
from starmill.retail import refresh
from starmill.retail.star import (
    StarSchema,
    build_dimensions,
    build_fact_sales,
    build_folded_fact,
    build_star_schema,
    quality_report,
    standard_checks,
)
from starmill.retail.tables import Sources, read_sources
from starmill.sources.catalog import Namespace
from tests.comparison import assert_matches_sql, assert_same_rows, rows
from tests.made_up import NOON, customer, make_sale, make_sources, write_tables

SALES, CUSTOMERS, DELIVERIES = 10_000, 1000, 600


def code(number: int) -> str:
    """Return a high-entropy ID that compresses poorly, so that few rows produce a large table."""
    return sha256(str(number).encode()).hexdigest()[:32]


@pytest.fixture(scope="module")
def session(spark) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    return session


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    sources = make_sources(spark)
    sales = [
        make_sale(code(number), customer=code(number % (CUSTOMERS + 10)))
        for number in range(SALES)
    ]
    edge_case_sales = [
        sales[0],
        make_sale(code(1), customer=code(7), quantity=2),
        make_sale(code(-1), customer=None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        raw_sales=sales + edge_case_sales,
        raw_customers=[
            customer(code(number), code(number + SALES)) for number in range(CUSTOMERS)
        ],
        raw_products=rows(sources.products),
        raw_stores=rows(sources.stores),
        sales_feed=[
            (n, NOON, *make_sale(code(20 * n), customer=code(n), quantity=3))
            for n in range(DELIVERIES)
        ],
    )


@pytest.fixture
def faulty(session, data_dir) -> Sources:
    """Return the sources with every customer row duplicated."""
    sources = read_sources(session, data_dir)
    return sources._replace(customers=sources.customers.union(sources.customers))


@pytest.fixture
def shuffles_per_sale(session, data_dir, shuffles):
    """Return a function that runs a job, checks it against its reference SQL and counts shuffles of full sales rows."""

    def count_shuffles(job, customer_rows: int = 0) -> int:
        assert_matches_sql(
            shuffles.add(job(session, data_dir)), get_reference_sql(job), data_dir
        )
        return round((shuffles.wide_rows - customer_rows) / SALES)

    return count_shuffles


@pytest.fixture
def stored_sales(spark, monkeypatch) -> list[DataFrame]:
    """Record the sales DataFrames written during the test."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def spy_write(df: DataFrame):
        if "sale_id" in df.columns:
            written_dfs.append(df)
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    return written_dfs


def test_each_staged_refresh_shuffles_sales_only_to_assign_surrogate_keys(
    shuffles_per_sale,
):
    # Each refresh also sorts the customer rows, which are as wide as sales rows.
    assert shuffles_per_sale(lake.etl_staged_refresh, customer_rows=2 * CUSTOMERS) == 2


def test_upsert_shuffles_unchanged_sales_only_to_partition_by_month(shuffles_per_sale):
    assert shuffles_per_sale(sales_upsert) == 1


def test_full_refresh_reads_gzipped_csv_and_shuffles_sales_once(
    shuffles_per_sale, monkeypatch
):
    files = []

    def spy_stage(extracted):
        files.extend(extracted.sales.inputFiles())
        return refresh.stage(extracted)

    monkeypatch.setattr(lake, "stage", spy_stage)
    assert shuffles_per_sale(lake.etl_full_refresh) == 1
    assert files and all(file.endswith(".csv.gz") for file in files)


def test_restart_shuffles_sales_once_per_attempt(shuffles_per_sale):
    assert shuffles_per_sale(lake.etl_restart_after_stop) == 2


def test_rejected_refresh_counts_fact_rows_without_shuffling_sales(
    session, faulty, shuffles, tmp_path
):
    audit_df = refresh.audited_refresh(session, str(tmp_path), sources=faulty)
    assert (
        "fact_sales",
        faulty.sales.join(faulty.customers, "customer_id").count(),
        False,
        0,
    ) in rows(audit_df)
    assert 0 < shuffles.wide_rows < SALES


def test_dry_run_detects_duplicate_customers_without_shuffling_sales(faulty, shuffles):
    assert rows(
        quality_report(faulty).filter("NOT passed").select("check_no", "violations")
    ) == [(1, CUSTOMERS)]
    assert 0 < shuffles.wide_rows < SALES


def test_range_encoded_fact_is_written_once_and_all_keys_are_validated(
    faulty, stored_sales
):
    dimensions = build_dimensions(faulty)
    fact_df = build_folded_fact(faulty.sales, dimensions)
    deduped_customers_df = dimensions.dim_customer.filter("customer_sk % 2 = 1")
    report_df = build_report(
        standard_checks(
            StarSchema(*dimensions, fact_df)._replace(dim_customer=deduped_customers_df)
        )
    )
    assert rows(report_df.filter("NOT passed").select("check_no", "violations")) == [
        (6, CUSTOMERS)
    ]
    assert len(stored_sales) == 1


def test_order_datetime_is_not_dictionary_encoded(spark):
    sources = make_sources(spark, sales=[make_sale()] * 1000)
    files = build_star_schema(sources).fact_sales.inputFiles()
    chunks = [
        chunk
        for file in files
        for chunk in pq.read_metadata(file).row_group(0).to_dict()["columns"]
    ]
    dict_encoded_columns = {
        chunk["path_in_schema"] for chunk in chunks if chunk["has_dictionary_page"]
    }
    assert (
        "channel" in dict_encoded_columns
        and "order_datetime" not in dict_encoded_columns
    )


def test_fact_stored_by_customer_has_same_rows_and_surrogate_keys(session, data_dir):
    sources = read_sources(session, data_dir)
    dimensions = build_dimensions(sources)
    by_key_df = build_fact_sales(sources.sales, dimensions)
    by_customer_df = build_fact_sales(sources.sales, dimensions, by_customer=True)
    assert_same_rows(by_customer_df.select(by_key_df.columns), by_key_df)


def test_fact_is_shuffled_once_for_surrogate_keys_and_once_per_layout(
    shuffles_per_sale,
):
    assert shuffles_per_sale(warehouse.fact_hash_layout) == 3


def test_both_layouts_store_all_fact_rows_as_zstd_parquet(spark, odd_dir, tmp_path):
    namespace = Namespace(spark, "compact_layouts", str(tmp_path))
    warehouse.fact_hash_layout(spark, odd_dir, namespace)
    fact_df = build_star_schema(read_sources(spark, odd_dir)).fact_sales
    for key in warehouse.FACT_LAYOUTS:
        stored_df = namespace.read(f"fact_sales_by_{key}")
        assert_same_rows(stored_df, fact_df)
        assert all(file.endswith(".zstd.parquet") for file in stored_df.inputFiles())
