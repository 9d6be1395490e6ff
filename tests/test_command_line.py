"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from starmill import __main__ as command_line
from starmill.plans import all_jobs
from starmill.retail.refresh import read_published
from tests.comparison import rows
from tests.made_up import VALID_CSV_LINE, SALES_CSV_HEADER

# These files contain synthetic test data.
SOURCE_FILES = {
    "raw/customers.csv": "customer_id,first_name,last_name,email,city,state,loyalty_tier,signup_date\n"
    "C1,Ada,Brook,ada@mail.example,Eastwick,EW,Seed,2024-01-01\n",
    "raw/products.csv": "product_id,product_name,category,sub_category,brand,unit_cost\nK1,Chá,Drinks,Tea,007,9.00\n",
    "raw/stores.csv": "store_id,store_name,city,state,region,store_format,opening_date\nL1,Harbour,,NA,,,2020-01-01\n",
    "raw/sales.csv": f"{SALES_CSV_HEADER}\n{VALID_CSV_LINE}\n",
    "reference/calendar.csv": "date_key,full_date,day,month,month_name,quarter,year,is_weekend\n",
}


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda app_name: spark)


@pytest.fixture
def lake(tmp_path) -> Path:
    for name, content in SOURCE_FILES.items():
        (tmp_path / "data" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "data" / name).write_text(content, encoding="utf-8")
    return tmp_path


def test_list_prints_every_job_with_description(capsys):
    assert command_line.main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys() and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_refresh_publishes_plain_csv_files(spark, lake):
    assert command_line.main(["refresh", str(lake)]) == 0
    (fact_file,) = (lake / "output" / "curated" / "releases" / "fact_sales").rglob(
        "*.csv"
    )
    _, record = fact_file.read_text().splitlines()
    assert (
        record
        == "1,V1,1,1,1,1,2026-01-05 10:00:00,2,9.50,0.50,19.00,18.50,Cash,Counter"
    )
    assert rows(read_published(spark, str(lake)).dim_product) == [
        (1, "K1", "Chá", "Drinks", "Tea", "007", 9, True)
    ]


def test_refresh_accepts_custom_time_format_and_registers_tables(spark, lake):
    localized_line = VALID_CSV_LINE.replace("2026-01-05T10:00:00", "05/01/2026 10:00")
    (lake / "data" / "raw" / "sales.csv").write_text(
        f"{SALES_CSV_HEADER}\n{localized_line}\n"
    )
    assert (
        command_line.main(
            [
                "refresh",
                str(lake),
                "--time-format",
                "dd/MM/yyyy HH:mm",
                "--schema",
                "shop",
            ]
        )
        == 0
    )
    report_df = spark.sql(
        "SELECT CAST(full_date AS STRING), transactions FROM shop.vw_sales_daily_channel"
    )
    assert rows(report_df) == [("2026-01-05", 1)]


def test_rejected_refresh_exits_nonzero_and_reports_failed_check(lake, capsys):
    with (lake / "data" / "raw" / "stores.csv").open("a") as stores_file:
        stores_file.write("L1,Twin,,,,,\n")
    assert command_line.main(["refresh", str(lake)]) == 1
    assert (
        "unique:store_code" in capsys.readouterr().err
        and not (lake / "output").exists()
    )


def test_run_writes_job_result_and_retains_tables(spark, small_dir, tmp_path):
    args = [
        "run",
        "stage_customers",
        small_dir,
        str(tmp_path / "result"),
        "--root",
        str(tmp_path / "lake"),
    ]
    assert command_line.main(args) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0
    assert (tmp_path / "lake" / "output" / "staging" / "customers").is_dir()
