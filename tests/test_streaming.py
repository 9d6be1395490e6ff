"""Tests that streaming jobs produce the same tables regardless of arrival order or micro-batch retries."""

from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest
from pyarrow.parquet import read_metadata
from pyspark.errors import StreamingQueryException

from starmill.operators.merge import MergedTable
from starmill.operators.routing import Intake
from starmill.plans import get_reference_sql
from starmill.plans.incremental.dimensions import dim_customer_upsert
from starmill.plans.streams import replays
from starmill.retail.incremental import (
    current_sales_at,
    live_customers_at,
    read_customer_dimension,
    init_customer_dimension,
)
from starmill.retail.sales import assign_surrogate_keys
from starmill.retail.tables import SALES_SCHEMA, SCHEMAS, read_masters, read_table
from starmill.sources.versioned import VersionedTable
from starmill.streaming import loads, totals
from starmill.streaming.batches import run_available_now
from starmill.streaming.daily_close import DailyBooks, close_days
from starmill.streaming.early_sales import (
    early_sales_at,
    open_first_records_table,
    buffer_early_sales,
)
from starmill.streaming.landing import ingest_uploads
from starmill.streaming.replay import Replay
from tests.comparison import assert_matches_sql, assert_same_rows, connect, rows
from tests.made_up import (
    VALID_CSV_LINE,
    SALES_CSV_HEADER,
    NOON,
    customer,
    make_edge_case_tables,
    make_sale,
    write_parquet_file,
)


class FailOnceAfterWrite(VersionedTable):
    """Table that fails once after writing batch 1, before the stream commits that batch to its checkpoint."""

    failed = False

    def replace(self, *args, batch_id=None, **options):
        super().replace(*args, batch_id=batch_id, **options)
        self._fail_once(batch_id)

    def adopt(self, *args, batch_id=None):
        super().adopt(*args, batch_id=batch_id)
        self._fail_once(batch_id)

    def _fail_once(self, batch_id):
        if batch_id == 1 and not self.failed:
            self.failed = True
            raise ConnectionError("made-up failure")


class StreamTestHarness:
    """Feeds shuffled edge-case rows to a job in two batches and restarts it after the second batch fails."""

    def __init__(self, spark, data_dir: str, folder: Path) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.checkpoint = str(folder / "checkpoint")
        self.deliveries = {}

    def stream(self, name: str, *batches: list[tuple]):
        if not batches:
            shuffled = make_edge_case_tables()[name]
            Random(0).shuffle(shuffled)
            batches = shuffled[::2], shuffled[1::2]
        self.deliveries[name] = batches
        (self.folder / name).mkdir()
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(
            str(self.folder / name)
        )

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, str(self.folder / name))

    def failing_table(self) -> VersionedTable:
        return FailOnceAfterWrite(self.spark, str(self.folder / "result"))

    def failing_merged_table(self, table_factory) -> MergedTable:
        """Return a fail-once table that compacts its first batch, so the second merges into existing base rows."""
        table = table_factory(self.spark, str(self.folder / "result"))
        table.changes, table.compact_every = (
            FailOnceAfterWrite(self.spark, table.changes.path),
            1,
        )
        return table

    def rows_written_for(self, job, name: str, row: tuple) -> int:
        """Run the job on one more input row and return the row count of the newly written files."""
        files_before = set(self.folder.glob("result*/**/*.parquet"))
        write_parquet_file(self.folder / name / "last.parquet", SCHEMAS[name], [row])
        run_available_now(job)
        return sum(
            read_metadata(file).num_rows
            for file in set(self.folder.glob("result*/**/*.parquet")) - files_before
        )

    def run(self, job) -> None:
        self.land(0)
        run_available_now(job)
        self.land(1)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            run_available_now(job)
        run_available_now(job)

    def land(self, batch_index: int) -> None:
        for name, batches in self.deliveries.items():
            write_parquet_file(
                self.folder / name / f"{batch_index}.parquet",
                SCHEMAS[name],
                batches[batch_index],
            )

    def assert_equals(self, job, result) -> None:
        assert_matches_sql(result, get_reference_sql(job), self.data_dir)


@pytest.fixture
def rig(spark, odd_dir, tmp_path) -> StreamTestHarness:
    return StreamTestHarness(spark, odd_dir, tmp_path)


def test_each_delivery_is_loaded_or_quarantined_exactly_once(spark, odd_dir, rig):
    fact = Intake(rig.failing_table(), rig.table("quarantine"))
    surrogate_keys = assign_surrogate_keys(
        read_masters(spark, odd_dir), str(rig.folder / "keys")
    )
    rig.run(
        loads.load_fact(rig.stream("sales_feed"), surrogate_keys, fact, rig.checkpoint)
    )
    rig.assert_equals(replays.stream_fact_load, fact.accepted.read())
    processed_ids = (
        fact.accepted.read()
        .select("delivery_id")
        .union(fact.quarantine.read().select("delivery_id"))
    )
    assert_same_rows(
        processed_ids, {row[:1] for row in make_edge_case_tables()["sales_feed"]}
    )


def test_upsert_sales_keeps_latest_record_per_sale(rig):
    sales = rig.failing_merged_table(current_sales_at)
    rig.run(loads.upsert_sales(rig.stream("sales_feed"), sales, rig.checkpoint))
    rig.assert_equals(
        replays.stream_sales_upsert,
        sales.read().select(*SALES_SCHEMA.names, "delivery_id", "received_at"),
    )


def assert_is_current_dimension(dimension_df, data_dir: str) -> None:
    """Assert that attributes match a batch upsert, surrogate keys have no gaps, and initial customers keep their keys."""
    actual = rows(dimension_df)
    with connect(data_dir) as conn:
        expected = rows(conn.sql(get_reference_sql(dim_customer_upsert)).fetchall())
        [(initial_count,)] = conn.sql(
            "SELECT count(DISTINCT customer_id) FROM raw_customers"
        ).fetchall()
    assert [row[0] for row in actual] == [row[0] for row in expected]
    assert actual[:initial_count] == expected[:initial_count]
    assert_same_rows([row[1:] for row in actual], [row[1:] for row in expected])


def test_upsert_customers_preserves_surrogate_keys(spark, odd_dir, rig):
    dimension = rig.failing_merged_table(live_customers_at)
    init_customer_dimension(dimension.base, read_table(spark, odd_dir, "raw_customers"))
    rig.run(
        loads.upsert_customers(
            rig.stream("customer_updates"), dimension, rig.checkpoint
        )
    )
    assert_is_current_dimension(read_customer_dimension(dimension), odd_dir)
    versions = dimension.base.read(), dimension.read()
    base_keys, final_keys = (
        set(rows(version.select("customer_sk", "customer_code")))
        for version in versions
    )
    assert base_keys < final_keys


def test_replayed_updates_produce_current_dimension(spark, small_dir):
    assert_is_current_dimension(
        replays.stream_customer_upsert(spark, small_dir), small_dir
    )


def test_replay_rejects_existing_directory(spark, odd_dir, tmp_path):
    with pytest.raises(FileExistsError):
        Replay(read_table(spark, odd_dir, "sales_feed"), "received_at", str(tmp_path))


def test_daily_totals_include_late_arriving_sales(rig):
    daily_totals = rig.failing_table()
    rig.run(
        totals.track_daily_channel_totals(
            rig.stream("raw_sales"), daily_totals, rig.checkpoint
        )
    )
    rig.assert_equals(replays.stream_daily_channel, daily_totals.read())


def test_sliding_windows_deduplicate_redelivered_sales(rig):
    windows = rig.failing_merged_table(totals.store_windows_at)
    rig.run(
        totals.track_store_windows(rig.stream("sales_feed"), windows, rig.checkpoint)
    )
    rig.assert_equals(replays.stream_store_windows, windows.read())


def test_hourly_quality_metrics_are_not_double_counted_on_retry(spark, odd_dir, rig):
    hourly_counts = rig.failing_table()
    rig.run(
        totals.monitor_quality(
            rig.stream("sales_feed"),
            read_masters(spark, odd_dir),
            hourly_counts,
            rig.checkpoint,
        )
    )
    rig.assert_equals(replays.stream_quality_monitor, hourly_counts.read())


def test_late_arriving_sales_merge_visit_sessions(rig):
    visits = rig.failing_merged_table(totals.visits_at)
    rig.run(totals.track_visits(rig.stream("raw_sales"), visits, rig.checkpoint))
    rig.assert_equals(replays.stream_customer_visits, visits.read())


def test_buffered_sales_are_released_by_out_of_order_customer_records(
    spark, odd_dir, rig
):
    buffered_sales = rig.failing_merged_table(early_sales_at)
    customers_df = read_table(spark, odd_dir, "raw_customers")
    streams = rig.stream("sales_feed"), rig.stream("customer_updates")
    first_records = open_first_records_table(spark, str(rig.folder / "records"))
    rig.run(
        buffer_early_sales(
            *streams, customers_df, buffered_sales, first_records, rig.checkpoint
        )
    )
    rig.assert_equals(replays.stream_early_sales, buffered_sales.read())


def make_stream_row(name: str, row_id: int) -> tuple:
    sale = make_sale(f"V{row_id}", customer=f"C{row_id}", store=f"L{row_id}")
    feed_payloads = {"sales_feed": sale, "customer_updates": customer(f"C{row_id}")}
    return (row_id, NOON, *feed_payloads[name]) if name in feed_payloads else sale


@pytest.mark.parametrize(
    ("name", "table_at", "track", "rows_per_change"),
    [
        ("sales_feed", current_sales_at, loads.upsert_sales, 1),
        ("customer_updates", live_customers_at, loads.upsert_customers, 1),
        ("sales_feed", totals.store_windows_at, totals.track_store_windows, 4),
        ("raw_sales", totals.visits_at, totals.track_visits, 1),
    ],
)
def test_single_row_batch_writes_only_changed_rows(
    spark, frame, rig, name, table_at, track, rows_per_change
):
    table = table_at(spark, str(rig.folder / "result"))
    if name == "customer_updates":
        init_customer_dimension(
            table.base, frame(SCHEMAS["raw_customers"], [customer("C1")])
        )
    job = track(
        rig.stream(name, [make_stream_row(name, i) for i in range(30)]),
        table,
        rig.checkpoint,
    )
    rig.land(0)
    run_available_now(job)
    table.compact()
    assert rig.rows_written_for(job, name, make_stream_row(name, 30)) == rows_per_change
    assert table.read().count() == 31 * rows_per_change


def test_customer_update_writes_only_new_record_and_released_sale(spark, frame, rig):
    feed = rig.stream(
        "sales_feed", [make_stream_row("sales_feed", i) for i in range(30)]
    )
    updates = rig.stream(
        "customer_updates", [make_stream_row("customer_updates", i) for i in range(29)]
    )
    buffered_sales = early_sales_at(spark, str(rig.folder / "result"))
    first_records = open_first_records_table(spark, str(rig.folder / "result_records"))
    job = buffer_early_sales(
        feed,
        updates,
        frame(SCHEMAS["raw_customers"], []),
        buffered_sales,
        first_records,
        rig.checkpoint,
    )
    rig.land(0)
    run_available_now(job)
    assert (
        rig.rows_written_for(
            job, "customer_updates", make_stream_row("customer_updates", 29)
        )
        == 2
    )
    assert rows(buffered_sales.read().groupBy("status").count()) == [("released", 30)]


def make_delivery_row(
    delivery_id: int, sale_day: int | None, received_day: int
) -> tuple:
    return (
        delivery_id,
        datetime(2026, 1, received_day, 23),
        *make_sale(at=sale_day and datetime(2026, 1, sale_day)),
    )


def test_redelivery_after_daily_close_is_counted_once(rig):
    batch = [
        make_delivery_row(1, 1, 1),
        make_delivery_row(2, 1, 9),
        make_delivery_row(2, 1, 9),
        make_delivery_row(3, 9, 9),
        make_delivery_row(4, None, 9),
    ]
    tables = DailyBooks(rig.table("closed"), rig.failing_table(), rig.table("backfill"))
    rig.run(close_days(rig.stream("sales_feed", batch, batch), tables, rig.checkpoint))

    assert rows(tables.closed_days.read().select("transactions")) == [(1,)]
    assert rows(tables.open_sales.read().select("delivery_id")) == [(3,)]
    assert rows(tables.backfill.read().select("delivery_id")) == [(2,), (4,)]


def test_late_arriving_sales_do_not_reopen_closed_day(rig):
    first_batch = [
        make_delivery_row(1, 1, 1),
        make_delivery_row(1, 1, 1),
        make_delivery_row(2, 1, 3),
        make_delivery_row(3, 4, 4),
        make_delivery_row(4, 30, 4),
    ]
    second_batch = [
        make_delivery_row(5, 1, 2),
        make_delivery_row(3, 4, 4),
        make_delivery_row(6, 4, 7),
        make_delivery_row(7, None, 7),
        make_delivery_row(8, 7, 7),
    ]
    tables = DailyBooks(rig.failing_table(), rig.table("open"), rig.table("backfill"))
    rig.run(
        close_days(
            rig.stream("sales_feed", first_batch, second_batch), tables, rig.checkpoint
        )
    )

    closed_df = tables.closed_days.read().select("sale_date", "transactions")
    assert rows(closed_df) == [(date(2026, 1, 1), 2), (date(2026, 1, 4), 1)]
    assert rows(tables.open_sales.read().select("delivery_id")) == [(8,)]
    backfill_df = tables.backfill.read().select("delivery_id", "reason")
    assert rows(backfill_df) == [(4, "ahead"), (5, "late"), (6, "late"), (7, "undated")]


def test_uploads_are_ingested_exactly_once_when_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = Intake.at(session, str(tmp_path / "staged"))
    ingest_log = FailOnceAfterWrite(session, str(tmp_path / "ledger"))
    job = ingest_uploads(
        session, str(landing), staged, ingest_log, str(tmp_path / "checkpoint")
    )

    # The last line of the first file and the header of the second are intentionally malformed.
    (landing / "shop 1+.csv").write_text(
        "\r\n".join([SALES_CSV_HEADER, *[VALID_CSV_LINE] * 200, "", 'V9,"cut']),
        newline="",
    )
    run_available_now(job)
    (landing / "shop2.csv").write_text(f"sale_id\n{VALID_CSV_LINE}\n")
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_available_now(job)
    run_available_now(job)

    assert rows(ingest_log.read()) == [
        ("shop 1+.csv", True, 201, 200, 1),
        ("shop2.csv", False, 1, 0, 1),
    ]
    assert rows(staged.accepted.read().select("line_no")) == [
        (line_no,) for line_no in range(2, 202)
    ]
    assert rows(staged.quarantine.read()) == [
        ("shop 1+.csv", 203, 'V9,"cut', "bad_record"),
        ("shop2.csv", 2, VALID_CSV_LINE, "bad_header"),
    ]


def test_uploads_are_keyed_by_relative_path_and_empty_files_are_logged(spark, tmp_path):
    landing = tmp_path / "landing zone"
    swapped_header = SALES_CSV_HEADER.replace(
        "unit_price,discount", "discount,unit_price"
    )
    for shop, header in (("shop1", SALES_CSV_HEADER), ("shop2", swapped_header)):
        (landing / shop).mkdir(parents=True)
        (landing / shop / "sales.csv").write_text(f"{header}\n{VALID_CSV_LINE}\n")
    staged = Intake.at(spark, str(tmp_path / "staged"))
    ingest_log = VersionedTable(spark, str(tmp_path / "ledger"))
    job = ingest_uploads(
        spark,
        str(landing),
        staged,
        ingest_log,
        str(tmp_path / "checkpoint"),
        batch_bytes=10_000,
    )
    run_available_now(job)
    (landing / "shop1" / "empty.csv").touch()
    run_available_now(job)

    assert rows(ingest_log.read()) == [
        ("shop1/empty.csv", False, 0, 0, 0),
        ("shop1/sales.csv", True, 1, 1, 0),
        ("shop2/sales.csv", True, 1, 1, 0),
    ]
    prices_df = staged.accepted.read().select("file_name", "unit_price")
    assert rows(prices_df) == [("shop1/sales.csv", "9.50"), ("shop2/sales.csv", "0.50")]

    (landing / "shop1" / "large.csv.part1").write_text(SALES_CSV_HEADER)
    with pytest.raises(StreamingQueryException, match="cannot take parts"):
        run_available_now(job)
