"""Incremental loads are idempotent and rewrite only the affected data."""

from datetime import date, datetime, timedelta

import pytest
from pyarrow.parquet import read_metadata

from starmill.operators.merge import merge_into
from starmill.operators.routing import Intake
from starmill.operators.uploads import parse_records, replay_quarantine, route_records
from starmill.plans.customers.identity import customer_merge
from starmill.plans.incremental.sales import fact_incremental_append, sales_upsert
from starmill.plans.staging.sales import sales_quarantine
from starmill.plans.staging.uploads import SHOP_FORMATS
from starmill.quality.gate import QualityError
from starmill.retail import incremental
from starmill.retail.sales import daily_channel_totals, assign_surrogate_keys
from starmill.retail.tables import (
    CUSTOMERS_SCHEMA,
    SALES_SCHEMA,
    SCHEMAS,
    MasterTables,
    read_table,
)
from starmill.sources.curated import CuratedZone
from starmill.sources.versioned import (
    VersionedTable,
    partition_by_day,
    partition_by_month,
)
from starmill.sources.zones import Zones
from tests.comparison import assert_same_rows, rows
from tests.made_up import (
    VALID_CSV_LINE,
    SALES_CSV_HEADER,
    NOON,
    customer,
    make_sale,
    make_sources,
    write_tables,
)

JANUARY, FEBRUARY, APRIL = (datetime(2025, month, 1) for month in (1, 2, 4))
ONE_HOUR_LATER = NOON + timedelta(hours=1)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path))


@pytest.fixture
def monthly(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), partition_by_month("order_datetime"))


@pytest.mark.parametrize("compact_every", [1, 50])
def test_merge_ignores_duplicate_and_stale_deliveries(
    spark, frame, tmp_path, compact_every
):
    sales = incremental.current_sales_at(spark, str(tmp_path / "sales"))
    sales.compact_every = compact_every
    incremental.init_current_sales(
        sales, frame(SALES_SCHEMA, [make_sale("V1"), make_sale("V2")])
    )
    latest_batch = [
        (1, ONE_HOUR_LATER, *make_sale("V2", at=APRIL, quantity=2)),
        (2, ONE_HOUR_LATER, *make_sale("V3", quantity=3)),
    ]
    for deliveries in (
        latest_batch,
        [*latest_batch, (3, NOON, *make_sale("V2", quantity=9))],
    ):
        incremental.merge_deliveries(sales, frame(SCHEMAS["sales_feed"], deliveries))
        current_df = sales.read().select("sale_id", "quantity", "merge_action")
        assert rows(current_df) == [
            ("V1", 1, "kept"),
            ("V2", 2, "updated"),
            ("V3", 3, "inserted"),
        ]


def test_compaction_rewrites_only_updated_daily_partition(spark, frame, tmp_path):
    sales = incremental.current_sales_at(
        spark, str(tmp_path / "sales"), partition_by_day("order_datetime")
    )
    incremental.init_current_sales(
        sales,
        frame(
            SALES_SCHEMA,
            [make_sale(f"V{day}", NOON + timedelta(day)) for day in range(3)],
        ),
    )
    partitions_before = set(sales.base.folders())
    incremental.merge_deliveries(
        sales,
        frame(
            SCHEMAS["sales_feed"], [(1, ONE_HOUR_LATER, *make_sale("V0", quantity=2))]
        ),
    )
    sales.compact()
    assert (
        len(partitions_before) == 3
        and len(partitions_before & set(sales.base.folders())) == 2
    )
    assert rows(sales.base.read().select("sale_id", "quantity")) == [
        ("V0", 2),
        ("V1", 1),
        ("V2", 1),
    ]


def test_upserting_one_correction_writes_one_row(spark, tmp_path):
    raw_sales = [make_sale(None), *(make_sale(f"V{i}") for i in range(50))]
    lake = tmp_path / "lake"
    sales_upsert(
        spark, write_tables(tmp_path / "monday", raw_sales=raw_sales), str(lake)
    )
    files_before = set(lake.rglob("*.parquet"))
    tuesday_dir = write_tables(
        tmp_path / "tuesday",
        raw_sales=raw_sales,
        sales_feed=[(1, NOON, *make_sale("V7", quantity=2))],
    )
    current_df = sales_upsert(spark, tuesday_dir, str(lake))
    assert (
        sum(
            read_metadata(file).num_rows
            for file in set(lake.rglob("*.parquet")) - files_before
        )
        == 1
    )
    assert rows(current_df.groupBy("merge_action", "quantity").count()) == [
        ("kept", 1, 49),
        ("updated", 2, 1),
    ]


def test_backfill_rewrites_only_affected_monthly_partitions(frame, monthly):
    monthly.replace(
        frame(
            SALES_SCHEMA,
            [
                make_sale("V1", JANUARY),
                make_sale("V2", FEBRUARY),
                make_sale("V2", FEBRUARY),
                make_sale("V2", None),
            ],
        )
    )
    january_partition = monthly.folders()[0]
    for _ in range(2):
        merge_into(monthly, frame(SALES_SCHEMA, [make_sale("V2", APRIL)]), ["sale_id"])
        assert rows(monthly.read().select("sale_id", "order_datetime")) == [
            ("V1", JANUARY),
            ("V2", APRIL),
        ]
        assert monthly.folders()[0] == january_partition and len(monthly.folders()) == 2


def test_customer_keys_are_stable_across_duplicate_and_stale_updates(
    spark, frame, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), incremental.partition_by_key_range())
    incremental.init_customer_dimension(
        table, frame(CUSTOMERS_SCHEMA, [customer("C5")])
    )
    latest_batch = [
        (1, ONE_HOUR_LATER, *customer("C5", tier=None)),
        (2, ONE_HOUR_LATER, *customer("C1", tier="Bloom")),
    ]
    for updates in (
        latest_batch,
        latest_batch,
        [(3, NOON, *customer("C5", tier="Stale"))],
    ):
        incremental.merge_customer_updates(
            table, frame(SCHEMAS["customer_updates"], updates)
        )
        customers_df = table.read().select(
            "customer_sk", "customer_code", "loyalty_tier"
        )
        assert rows(customers_df) == [(1, "C5", None), (2, "C1", "Bloom")]


def test_dimension_with_duplicate_keys_is_not_committed(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path), incremental.partition_by_key_range())
    incremental.init_customer_dimension(table, frame(CUSTOMERS_SCHEMA, [customer()]))
    table.append(table.read())
    with pytest.raises(QualityError):
        incremental.merge_customer_updates(
            table, frame(SCHEMAS["customer_updates"], [])
        )
    assert table.version() == 2


def test_append_continues_key_sequence_and_is_idempotent(
    spark, frame, table, tmp_path_factory
):
    sources = make_sources(
        spark,
        sales=[make_sale("V1"), make_sale("V1"), make_sale("V2", customer="stranger")],
    )
    keys = assign_surrogate_keys(
        MasterTables(sources.customers, sources.products, sources.stores),
        str(tmp_path_factory.mktemp("keys")),
    )
    incremental.init_fact(table, sources.sales, keys)
    files_before = set(table.read().inputFiles())
    feed_df = frame(
        SCHEMAS["sales_feed"], [(i, NOON, *make_sale(f"V{4 - i}")) for i in (1, 2, 3)]
    )

    assert rows(
        incremental.append_new_sales(table, feed_df, keys).select("sale_sk", "sale_id")
    ) == [(3, "V3"), (4, "V2")]
    assert rows(incremental.append_new_sales(table, feed_df, keys)) == []
    assert files_before < set(table.read().inputFiles()) and table.read().count() == 4


def test_subsequent_load_preserves_existing_rows_and_surrogate_keys(spark, tmp_path):
    sources = make_sources(spark)
    master_tables = {
        "raw_products": rows(sources.products),
        "raw_stores": rows(sources.stores),
    }
    monday_feed = [
        (1, NOON, *make_sale("V1", customer="C5")),
        (2, NOON, *make_sale(None)),
    ]
    tuesday_feed = [
        (3, ONE_HOUR_LATER, *make_sale("V2", customer="C1")),
        (4, ONE_HOUR_LATER, *make_sale("V3", customer="C5")),
        (5, ONE_HOUR_LATER, *make_sale(None)),
    ]
    lake = str(tmp_path / "lake")
    for day, customer_codes, feed in (
        ("monday", ["C5"], monday_feed),
        ("tuesday", ["C1", "C5"], tuesday_feed),
    ):
        data_dir = write_tables(
            tmp_path / day,
            **master_tables,
            raw_customers=list(map(customer, customer_codes)),
            sales_feed=feed,
        )
        appended_df = fact_incremental_append(spark, data_dir, lake)
        current_df = sales_upsert(spark, data_dir, lake)

    assert rows(appended_df.select("sale_sk", "sale_id", "customer_sk")) == [
        (2, "V2", 2),
        (3, "V3", 1),
    ]
    assert rows(current_df.select("sale_id")) == [("V1",), ("V2",), ("V3",)]
    quarantined_df = VersionedTable(
        spark, f"{Zones(lake).staging}/current_sales_quarantine"
    ).read()
    assert rows(quarantined_df.select("delivery_id")) == [(2,), (5,)]


def test_summary_refresh_drops_empty_days_and_skips_unaffected_days(frame, table):
    sales_df = frame(
        SALES_SCHEMA, [make_sale("V1", JANUARY), make_sale("V2", FEBRUARY)]
    )
    # Seed February with a quantity that differs from the source to detect any recomputation.
    table.replace(
        daily_channel_totals(
            frame(
                SALES_SCHEMA,
                [make_sale("V1", JANUARY), make_sale("V2", FEBRUARY, quantity=77)],
            )
        )
    )
    feed_df = frame(
        SCHEMAS["sales_feed"], [(1, NOON, *make_sale("V1", APRIL, quantity=2))]
    )
    for _ in range(2):
        incremental.refresh_daily_summary(table, sales_df, feed_df)
        summary_df = table.read().select("sale_date", "total_quantity")
        assert rows(summary_df) == [(date(2025, 2, 1), 77), (date(2025, 4, 1), 2)]


def test_staged_and_quarantined_sales_reconcile_with_source(spark, odd_dir, tmp_path):
    quarantined_df = sales_quarantine(spark, odd_dir, str(tmp_path))
    staged_df = Intake.at(
        spark, f"{Zones(str(tmp_path)).staging}/sales"
    ).accepted.read()
    assert_same_rows(
        staged_df.union(quarantined_df.drop("reasons")),
        read_table(spark, odd_dir, "raw_sales"),
    )


def test_quarantine_replay_is_idempotent_after_partial_failure(
    spark, frame, tmp_path, monkeypatch
):
    # The last two lines are intentionally malformed.
    csv_lines = [
        SALES_CSV_HEADER,
        VALID_CSV_LINE,
        VALID_CSV_LINE.replace("9.50", '"$9,5"'),
        VALID_CSV_LINE.replace("9.50", "9.505"),
        "cut",
    ]
    lines_df = frame(
        SCHEMAS["sales_csv_lines"],
        [("a.csv", *line) for line in enumerate(csv_lines, 1)],
    )
    intake = Intake.at(spark, str(tmp_path / "uploads"))
    route_records(parse_records(lines_df, SALES_SCHEMA), intake)

    def raise_connection_error(df):
        raise ConnectionError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(intake.quarantine, "replace", raise_connection_error)
        replay_quarantine(intake, SALES_SCHEMA, SHOP_FORMATS)
    replay_quarantine(intake, SALES_SCHEMA, SHOP_FORMATS)
    files_before = set(tmp_path.rglob("*"))
    replay_quarantine(intake, SALES_SCHEMA, SHOP_FORMATS)

    assert rows(intake.accepted.read().select("line_no", "unit_price")) == [
        (2, 9.5),
        (3, 9.5),
    ]
    quarantined_df = intake.quarantine.read().select("line_text", "reason")
    assert rows(quarantined_df) == [(csv_lines[3], "bad_value"), ("cut", "bad_record")]
    assert set(tmp_path.rglob("*")) == files_before


def test_customer_merge_maps_all_ids_and_preserves_all_sales(spark, odd_dir, tmp_path):
    customer_merge(spark, odd_dir, str(tmp_path))
    zone = CuratedZone(spark, Zones(str(tmp_path)).curated)
    key_map = dict(rows(zone.read("customer_key_map")))
    sales_df = zone.read("merged_sales")
    assert key_map.keys() == {
        row.customer_id for row in read_table(spark, odd_dir, "raw_customers").collect()
    } - {None}
    assert all(
        row.customer_sk == key_map.get(row.customer_id) for row in sales_df.collect()
    )
    assert_same_rows(
        sales_df.drop("customer_sk"), read_table(spark, odd_dir, "raw_sales")
    )
