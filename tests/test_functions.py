"""Tests for column expressions."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from math import copysign, nan

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, struct

from starmill.functions import conditions, dates, money, parsing, text
from starmill.retail.tables import DATE, INT, MONEY, TIMESTAMP
from tests import made_up


def evaluate(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts_are_exact_and_null_on_overflow(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    cases = [
        (3, "0.10", "0.05", "0.30", "0.25"),
        (1, "2.00", "5.00", "2.00", "-3.00"),
        (1, "2.00", None, "2.00", None),
        (101, "99999999.99", "99999999.99", None, None),
        (100, "99999999.99", "-1.00", "9999999999.00", None),
    ]
    decimal_cases = [
        (quantity, *(value and Decimal(value) for value in values))
        for quantity, *values in cases
    ]
    schema = "quantity int, unit_price decimal(10,2), discount decimal(10,2)"
    sales_df = made_up.frame(session, schema, [case[:3] for case in decimal_cases])
    assert evaluate(sales_df, array(money.gross_amount(), money.net_amount())) == [
        list(case[3:]) for case in decimal_cases
    ]


def test_totals_are_exact_when_cents_exceed_64_bits(spark):
    max_amount = Decimal("9999999999.99")
    amounts = [
        lit(max_amount),
        lit(-max_amount),
        lit(Decimal("-0.01")),
        lit(None).cast(money.AMOUNT),
    ]
    totals = spark.range(20_000_000).agg(*map(money.total, amounts)).first()
    assert totals == (max_amount * 20_000_000, -max_amount * 20_000_000, -200_000, None)


def test_round_cents_matches_numpy(spark):
    rounded = evaluate(spark.range(-5000, 20_000), money.round_cents(col("id") / 1000))
    assert rounded == np.round(np.arange(-5000, 20_000) / 1000, 2).tolist()
    assert all(copysign(1, value) == 1 for value in rounded if value == 0)


def test_float_amounts_round_both_gross_and_net(frame):
    sales_df = frame(
        "quantity int, price double, discount double",
        [(1, 0.125, 0.004), (2, None, 1.0), (1, 8.345, None)],
    )
    amounts = money.float_amounts("quantity", "price", "discount")
    assert evaluate(sales_df, array(*amounts.values())) == [
        [0.12, 0.12],
        [None, None],
        [8.35, None],
    ]


def test_threshold_is_inclusive_and_false_for_null_and_nan(frame):
    costs_df = frame("cost double", [(8.99,), (9.0,), (None,), (nan,)])
    assert evaluate(costs_df, conditions.at_least("cost", 9)) == [
        False,
        True,
        False,
        False,
    ]


def test_full_name_propagates_null(frame):
    names_df = frame(
        "first_name string, last_name string",
        [("Ada", "Brook"), ("Ada", None), ("", "")],
    )
    assert evaluate(names_df, text.full_name()) == ["Ada Brook", None, " "]


def test_calendar_attributes(frame):
    dates_df = frame("d date", [(date(2025, 3, 1),), (date(2024, 12, 30),)])
    assert evaluate(dates_df, struct(*dates.calendar_attributes("d").values())) == [
        (20250301, date(2025, 3, 1), 1, 3, "Março", 1, 2025, 1),
        (20241230, date(2024, 12, 30), 30, 12, "Dezembro", 4, 2024, 0),
    ]


def test_invalid_date_keys_parse_to_null(frame):
    keys_df = frame(
        "k int", [(20240229,), (20250229,), (20251301,), (0,), (-20250101,), (None,)]
    )
    assert evaluate(keys_df, dates.date_from_key("k")) == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
        None,
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(strained_frame):
    timestamps_df = strained_frame(
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2025, 3, 9, 2, 30, 0, 1), datetime(2025, 3, 9, 1, 30))],
    )
    assert evaluate(
        timestamps_df, struct(dates.hour_start("a"), dates.seconds_between("a", "b"))
    ) == [(datetime(2025, 3, 9, 2), -3601)]


def test_unicode_nfc_and_spelling_normalization(frame):
    names_df = frame("name string", [("Jose\u0301 D'Ávila",), ("plain",), (None,)])
    assert evaluate(names_df, text.normalize_nfc("name")) == [
        "Jos\u00e9 D'Ávila",
        "plain",
        None,
    ]
    assert evaluate(names_df, text.normalize_spelling("name")) == [
        "josedavila",
        "plain",
        None,
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_writer_output(frame, quoting):
    records = [
        list(record)
        for record in product(
            ["", " a ", '"', '""', ",", '",', "\\", 'x"' * 9000], repeat=2
        )
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = frame(
        "line string", [(line,) for line in buffer.getvalue().splitlines()]
    )
    assert evaluate(lines_df, parsing.split_fields("line")) == records


def test_split_fields_returns_null_for_malformed_lines(frame):
    # These lines are intentionally malformed.
    lines = [None, "", '"open,b', 'a"b,c', '"a"b,c', ' "a",b', 'a,"""']
    lines_df = frame("line string", [(line,) for line in lines])
    assert evaluate(lines_df, parsing.split_fields("line")) == [None] * len(lines)


@pytest.mark.parametrize(
    ("data_type", "value", "canonical", "merely_lossless", "malformed"),
    [
        (INT, 7, "007", [" 7", "+7"], ["7.5", "seven", "2147483648"]),
        (
            MONEY,
            Decimal("9.50"),
            "9.5",
            ["9.500", "+9.50 "],
            ["9.505", "9,50", "1e2", "100000000"],
        ),
        (
            DATE,
            date(2025, 3, 1),
            "2025-03-01",
            ["2025-03-01 00:00:00"],
            ["2025", "2025-02-30", "2025-03-01 12:00:00"],
        ),
        (
            TIMESTAMP,
            datetime(2025, 3, 1),
            "2025-03-01T00:00:00",
            ["2025-03-01"],
            ["2025-03-01T00:00:00Z", "now"],
        ),
    ],
)
def test_values_are_parsed_strictly(
    frame, data_type, value, canonical, merely_lossless, malformed
):
    raw_df = frame(
        "t string",
        [(raw_value,) for raw_value in [canonical, *merely_lossless, *malformed]],
    )
    parsed = evaluate(
        raw_df,
        array(
            parsing.parse_canonical("t", data_type),
            parsing.parse_lossless("t", data_type),
        ),
    )
    assert parsed == [[value, value]] + [[None, value]] * len(merely_lossless) + [
        [None, None]
    ] * len(malformed)
