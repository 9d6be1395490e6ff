"""Approximate results stay within their error bounds of the exact results."""

from math import ceil, floor

import pytest

from starmill.plans.estimates.samples import audit_sample
from starmill.plans.estimates.sketches import (
    approx_active_members,
    approx_distinct_customers,
    approx_hot_keys,
    approx_ticket_quantiles,
)
from tests.comparison import connect


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir: str, sql: str) -> dict[tuple, tuple]:
    with connect(data_dir) as connection:
        return index_by_first_two_columns(connection.sql(sql).fetchall())


def index_by_first_two_columns(rows) -> dict[tuple, tuple]:
    rows_by_key = {tuple(row[:2]): tuple(row[2:]) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_distinct_counts_are_close(estimated, exact) -> None:
    assert {key: row[0] for key, row in estimated.items()} == {
        key: row[0] for key, row in exact.items()
    }
    assert all(
        abs(estimated[key][1] - count) <= max(2, 0.05 * count)
        for key, (_, count) in exact.items()
    )


def test_distinct_customers(spark, data_dir):
    exact = query_exact_results(
        data_dir,
        """SELECT store_id, date_trunc('month', order_datetime)::DATE AS m, count(*), count(DISTINCT customer_id)
        FROM raw_sales WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND order_datetime IS NOT NULL
        GROUP BY CUBE (store_id, m) HAVING count(*) > 0""",
    )
    assert_distinct_counts_are_close(
        index_by_first_two_columns(
            approx_distinct_customers(spark, data_dir).collect()
        ),
        exact,
    )


def test_active_members(spark, data_dir):
    exact = query_exact_results(
        data_dir,
        """SELECT DISTINCT channel, order_datetime::DATE AS d, count(*) OVER (PARTITION BY channel, d),
            count(DISTINCT customer_id) OVER (PARTITION BY channel ORDER BY d RANGE INTERVAL 29 DAY PRECEDING)
        FROM raw_sales WHERE customer_id <> 'C000000000' AND order_datetime IS NOT NULL""",
    )
    assert_distinct_counts_are_close(
        index_by_first_two_columns(approx_active_members(spark, data_dir).collect()),
        exact,
    )


def test_ticket_quantiles(spark, data_dir):
    exact = query_exact_results(
        data_dir,
        """SELECT store_id, channel, list(amount ORDER BY amount) FROM (
            SELECT store_id, channel, sum(try_cast(
                try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)
            )) AS amount
            FROM raw_sales WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND order_datetime IS NOT NULL
            GROUP BY store_id, channel, customer_id, order_datetime
        ) WHERE amount IS NOT NULL GROUP BY ALL""",
    )
    estimated = index_by_first_two_columns(
        approx_ticket_quantiles(spark, data_dir).collect()
    )
    assert estimated.keys() == exact.keys()
    for key, (amounts,) in exact.items():
        ticket_count, *estimates = estimated[key]
        assert ticket_count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = floor((quantile - 0.005) * ticket_count)
            max_rank = ceil((quantile + 0.005) * ticket_count + 1)
            assert (
                amounts[max(min_rank, 1) - 1]
                <= estimate
                <= amounts[min(max_rank, ticket_count) - 1]
            )


def test_hot_keys(spark, data_dir):
    exact = query_exact_results(
        data_dir,
        """SELECT name, id, count(*), sum(count(*)) OVER (PARTITION BY name)
        FROM raw_sales UNPIVOT (id FOR name IN (customer_id, product_id, store_id)) GROUP BY name, id""",
    )
    estimated = index_by_first_two_columns(approx_hot_keys(spark, data_dir).collect())
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= estimated.keys()
    for key, (estimate, non_null_count) in estimated.items():
        count, total = exact[key]
        assert (
            non_null_count == total
            and count >= 0.005 * total
            and abs(estimate - count) <= 0.005 * total
        )


def test_audit_sample_is_complete_and_unbiased(spark, data_dir):
    populations = query_exact_results(
        data_dir,
        """SELECT store_id, count(DISTINCT sale_id), list(DISTINCT sale_id ORDER BY sale_id)
        FROM raw_sales WHERE store_id IS NOT NULL AND sale_id IS NOT NULL GROUP BY store_id""",
    )
    samples = index_by_first_two_columns(audit_sample(spark, data_dir).collect())
    assert len(samples) == sum(min(size, 20) for _, size in populations)
    in_lower_half = []
    for (store_id, size), (sale_ids,) in populations.items():
        store_sample = {samples[store_id, i + 1] for i in range(min(size, 20))}
        assert len(store_sample) == min(size, 20) and store_sample <= {
            (sale_id, size) for sale_id in sale_ids
        }
        in_lower_half += [
            sale_ids.index(sale_id) < size / 2 for sale_id, _ in store_sample
        ]
    assert (
        len(in_lower_half) < 500
        or 0.45 < sum(in_lower_half) / len(in_lower_half) < 0.55
    )
