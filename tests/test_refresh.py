"""Tests for the full refresh from CSV files to the curated zone, and for the warehouse load."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from starmill.plans.etl.lake import etl_full_refresh
from starmill.quality.gate import QualityError, build_report
from starmill.retail import star as star_module
from starmill.retail.refresh import (
    audited_refresh,
    export_sources,
    extract,
    full_refresh,
    source_path,
)
from starmill.retail.staging import staged_refresh
from starmill.retail.star import (
    StarSchema,
    build_star_schema,
    quality_report,
    standard_checks,
)
from starmill.retail.tables import SCHEMAS, SOURCE_TABLES, read_sources
from starmill.retail.warehouse import DAILY_CHANNEL_VIEW, load_warehouse
from starmill.sources.catalog import Namespace
from starmill.sources.curated import CuratedZone
from starmill.sources.versioned import VersionedTable
from starmill.sources.zones import Zones
from tests.comparison import get_physical_plan, rows
from tests.made_up import VALID_CSV_LINE, NOON, customer, make_sale, make_sources

SATURDAY_NIGHT = datetime(2025, 3, 8, 23, 59, 59)
SALES = [
    make_sale("V3", quantity=3, discount="1.50"),
    make_sale("V2", at=SATURDAY_NIGHT, customer="stranger"),
    make_sale("V1"),
]


def read_published_tables(spark, root: Path) -> dict[str, list[tuple]]:
    zone = CuratedZone(spark, Zones(str(root)).curated)
    return {name: rows(zone.read(name)) for name in zone.paths()}


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("lake")
    export_sources(make_sources(spark, sales=SALES), str(root))
    full_refresh(spark, str(root))
    return root


@pytest.fixture(scope="module")
def first_publication(spark, lake) -> dict[str, list[tuple]]:
    return read_published_tables(spark, lake)


@pytest.fixture(scope="module")
def star(spark) -> StarSchema:
    return build_star_schema(
        make_sources(spark, sales=[*SALES, make_sale("V4", discount=None)])
    )


def test_orphan_sale_leaves_no_surrogate_key_gap_and_keeps_its_dim_date_row(
    first_publication,
):
    assert set(first_publication) == set(StarSchema._fields)
    assert first_publication["fact_sales"] == [
        (1, "V1", 1, 1, 1, 1, NOON, 1, 10, 0, 10, 10, "Cash", "Counter"),
        (
            2,
            "V3",
            1,
            1,
            1,
            1,
            NOON,
            3,
            10,
            Decimal("1.50"),
            30,
            Decimal("28.50"),
            "Cash",
            "Counter",
        ),
    ]
    assert first_publication["dim_date"][1] == (
        2,
        20250308,
        date(2025, 3, 8),
        8,
        3,
        "Março",
        1,
        2025,
        1,
    )


def test_interrupted_refresh_publishes_nothing_and_rerun_is_idempotent(
    spark, lake, first_publication
):
    def fail_after_write(table_name):
        raise TimeoutError(table_name)

    key_shifting_sources = make_sources(
        spark, customers=[customer("C0"), customer("C1")]
    )
    with pytest.raises(TimeoutError, match="dim_customer"):
        full_refresh(
            spark, str(lake), sources=key_shifting_sources, on_written=fail_after_write
        )
    assert read_published_tables(spark, lake) == first_publication

    full_refresh(spark, str(lake))
    assert read_published_tables(spark, lake) == first_publication


def test_rejected_refresh_reports_all_failed_checks_and_writes_nothing(spark, lake):
    files_before = sorted(lake.rglob("*"))
    invalid_sources = make_sources(
        spark,
        customers=[customer(), customer()],
        sales=[make_sale(None), make_sale(at=None)],
    )
    with pytest.raises(QualityError) as exc_info:
        full_refresh(spark, str(lake), sources=invalid_sources)
    assert exc_info.value.failed_checks == [
        "unique:customer_code",
        "not_null:sale_id, date_sk, store_sk, product_sk, customer_sk, order_datetime",
        "not_null:order_datetime",
    ]
    assert sorted(lake.rglob("*")) == files_before


def test_audit_of_rejected_refresh_reports_previously_published_row_counts(spark, lake):
    audit_df = audited_refresh(
        spark, str(lake), sources=make_sources(spark, customers=[customer()] * 3)
    )
    assert {("dim_customer", 3, False, 1), ("fact_sales", 3, False, 2)} < set(
        rows(audit_df)
    )


def test_join_explosion_is_rejected_without_building_fact_table(spark, tmp_path):
    copies = 10_000
    sources = make_sources(
        spark, customers=[customer()] * copies, sales=[make_sale(None)] * copies
    )
    sources = sources._replace(
        products=sources.products.withColumn(
            "n", explode(sequence(lit(1), lit(copies)))
        )
    )
    with pytest.raises(QualityError, match=f"sale_id={copies**3}$") as exc_info:
        full_refresh(spark, str(tmp_path), sources=sources)
    assert "fact_sales" not in exc_info.value.tables


def test_dry_run_report_matches_checks_on_full_fact_table(spark, odd_dir):
    sources = read_sources(spark, odd_dir)
    assert rows(quality_report(sources)) == rows(
        build_report(standard_checks(build_star_schema(sources)))
    )


def test_dry_run_checks_actual_fact_table_when_ids_are_unique(spark, monkeypatch):
    build_fact = star_module.build_fact_sales
    monkeypatch.setattr(
        star_module,
        "build_fact_sales",
        lambda *args: build_fact(*args).withColumn("store_sk", lit(99)),
    )
    assert rows(
        quality_report(make_sources(spark)).filter("NOT passed").select("check_no")
    ) == [(8,)]


def test_standard_checks_scan_fact_table_twice(spark, star):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    instrumented_star = star._replace(
        fact_sales=star.fact_sales.mapInArrow(count_rows, star.fact_sales.schema)
    )
    build_report(standard_checks(instrumented_star)).collect()
    assert rows_scanned.value == 2 * star.fact_sales.count()


def test_extract_splits_single_line_csv_and_preserves_multiline_records(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    records = {
        "sales": [VALID_CSV_LINE] * 300,
        "customers": ['C1,"Ada\nMay",Brook,,,,,'] * 300,
    }
    for source, table in SOURCE_TABLES.items():
        file = Path(source_path(Zones(str(tmp_path)), source))
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            "\n".join([",".join(SCHEMAS[table].names), *records.get(source, [])])
        )
    extracted = extract(session, str(tmp_path))
    partition_counts = rows(extracted.sales.groupBy(spark_partition_id()).count())
    assert (
        len(partition_counts) >= 4
        and sum(count for _, count in partition_counts) == 300
    )
    assert rows(extracted.customers.groupBy("first_name").count()) == [
        ("Ada\nMay", 300)
    ]


def test_etl_full_refresh_is_idempotent(spark, odd_but_passing_dir, tmp_path):
    first, second = (
        rows(etl_full_refresh(spark, odd_but_passing_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second != []


def test_staged_refresh_loads_or_quarantines_every_sale_and_creates_view(
    spark, frame, tmp_path
):
    sources = make_sources(
        spark,
        customers=[customer(), customer()],
        sales=[*SALES, make_sale(None), make_sale("V5", at=None)],
    )
    feed_df = frame(
        SCHEMAS["sales_feed"],
        [(1, NOON, *make_sale("V1", quantity=2)), (2, NOON, *make_sale(None))],
    )
    staged_refresh(
        spark,
        str(tmp_path),
        sources=sources,
        deliveries={"sales": feed_df},
        schema="staged",
    )

    def read_staged_rows(name: str, *columns: str) -> list[tuple]:
        return rows(
            VersionedTable(spark, f"{Zones(str(tmp_path)).staging}/{name}")
            .read()
            .select(*columns)
        )

    assert rows(
        spark.sql("SELECT sale_sk, sale_id, quantity FROM staged.fact_sales")
    ) == [(1, "V1", 2), (2, "V3", 3)]
    assert rows(spark.table(f"staged.{DAILY_CHANNEL_VIEW}")) == [
        (NOON.date(), "Counter", Decimal("48.50"), 5, 2)
    ]
    quarantined_rows = read_staged_rows("fact_sales_quarantine", "sale_id", "reasons")
    assert quarantined_rows == [("V2", "unknown_customer"), ("V5", "no_order_datetime")]
    assert read_staged_rows("merged_sales_quarantine", "delivery_id", "reasons") == [
        (2, "no_sale_id"),
        (None, "no_sale_id"),
    ]


def test_standard_checks_detect_duplicate_and_orphan_keys(star):
    invalid_star = star._replace(
        dim_store=star.dim_store.limit(0), dim_date=star.dim_date.union(star.dim_date)
    )
    failed_df = (
        build_report(standard_checks(invalid_star))
        .filter("NOT passed")
        .select("check_no", "check_name", "violations")
    )
    assert rows(failed_df) == [
        (4, "unique:date_key", 2),
        (8, "fk:store_sk->store_sk", 1),
    ]


def test_load_warehouse_rejects_duplicate_primary_key(spark, star, tmp_path):
    star_with_duplicates = star._replace(dim_store=star.dim_store.union(star.dim_store))
    with pytest.raises(QualityError, match="unique:store_sk"):
        load_warehouse(
            star_with_duplicates, Namespace(spark, "refusing_warehouse", str(tmp_path))
        )


def test_load_warehouse_is_idempotent_and_creates_queryable_view(spark, star, tmp_path):
    namespace = Namespace(spark, "test_warehouse", str(tmp_path))
    load_warehouse(star, namespace)
    rejected = load_warehouse(star, namespace)

    assert rows(rejected["fact_sales"].select("sale_id", "reasons")) == [
        ("V4", "not_null:discount")
    ]
    assert rows(namespace.read(DAILY_CHANNEL_VIEW)) == [
        (NOON.date(), "Counter", Decimal("38.50"), 4, 2)
    ]
    assert {
        row.tableName
        for row in spark.sql("SHOW TABLES IN test_warehouse")
        .filter("NOT isTemporary")
        .collect()
    } == {
        *StarSchema._fields,
        DAILY_CHANNEL_VIEW,
    }
    assert "Exchange" not in get_physical_plan(
        namespace.read("fact_sales").groupBy("store_sk").count()
    )

    spark.sql(
        "INSERT INTO test_warehouse.dim_product (product_sk, product_code, product_name) VALUES (9, 'K9', 'Tea')"
    )
    assert rows(namespace.read("dim_product").select("product_sk", "premium_flag")) == [
        (1, False),
        (9, False),
    ]
