"""Models outperform naive baselines on held-out sales, avoid data leakage, and handle edge-case and empty input."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest

from starmill.operators.factorisation import ImplicitALS
from starmill.plans.customers.identity import (
    customer_fuzzy_match,
    select_best_matches,
    normalize_records,
)
from starmill.plans.learning.churn import customer_churn_scores
from starmill.plans.learning.forecast import store_demand_forecast
from starmill.plans.learning.pricing import sale_anomaly_scores
from starmill.plans.learning.recommendations import product_recommendations, recommend
from starmill.plans.learning.segments import customer_segments
from starmill.retail.tables import read_table
from starmill.sources.curated import CuratedZone
from tests.comparison import assert_matches_sql, assert_same_rows, connect, rows
from tests.made_up import customer, make_edge_case_tables, make_sale, write_tables

CHURN_FEATURES_SQL = """
    SELECT customer_id, (DATE '2025-10-01' - max(day) FILTER (day < '2025-10-01'))::INTEGER AS recency_days,
        count(DISTINCT day) FILTER (day < '2025-10-01') AS frequency,
        NOT bool_or(day BETWEEN '2025-10-01' AND '2025-12-29') AS churned
    FROM (SELECT customer_id, order_datetime::DATE AS day FROM raw_sales WHERE customer_id <> 'C000000000')
    GROUP BY customer_id HAVING frequency > 0
"""
DEMAND_FEATURES_SQL = """
    WITH sold AS (SELECT store_id, order_datetime::DATE AS day, count(*) AS n FROM raw_sales GROUP BY ALL),
    steps AS (SELECT DISTINCT store_id, unnest(range(28))::INTEGER AS step FROM sold WHERE day < '2025-11-03')
    SELECT steps.store_id, DATE '2025-11-03' + step AS forecast_date,
        coalesce(later.n, 0) AS actual, coalesce(earlier.n, 0) AS baseline
    FROM steps
    LEFT JOIN sold AS later ON later.store_id = steps.store_id AND later.day = DATE '2025-11-03' + step
    LEFT JOIN sold AS earlier ON earlier.store_id = steps.store_id AND earlier.day = DATE '2025-10-27' + step % 7
    WHERE steps.store_id IS NOT NULL
"""
MEMBER_FEATURES_SQL = """
    SELECT customer_id,
        ((SELECT max(order_datetime)::DATE FROM raw_sales) - max(order_datetime)::DATE)::INTEGER AS recency_days,
        count(DISTINCT order_datetime::DATE) AS frequency,
        greatest(0, sum(try_cast(
            try_cast(quantity::DECIMAL(20, 0) * unit_price AS DECIMAL(12, 2)) - discount AS DECIMAL(12, 2)
        ))) AS monetary
    FROM raw_sales WHERE customer_id <> 'C000000000' AND order_datetime IS NOT NULL GROUP BY customer_id
"""
PURCHASES_SQL = """
    SELECT DISTINCT order_datetime >= '2025-10-01', customer_id, product_id FROM raw_sales
    WHERE customer_id <> 'C000000000' AND product_id IS NOT NULL AND order_datetime IS NOT NULL
"""
INVALID_SALES = [make_sale(at=None), make_sale(store=None, customer=None), (None,) * 10]


def load_train_test_purchases(data_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    """Return the products each member purchased before the cutoff (train) and on or after it (test)."""
    train, test = defaultdict(set), defaultdict(set)
    with connect(data_dir) as conn:
        for is_test, member, product in conn.sql(PURCHASES_SQL).fetchall():
            (test if is_test else train)[member].add(product)
    return train, test


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    "job",
    [
        customer_segments,
        customer_churn_scores,
        store_demand_forecast,
        product_recommendations,
        sale_anomaly_scores,
        customer_fuzzy_match,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("job", "facts", "learned", "highest"),
    [
        (customer_segments, MEMBER_FEATURES_SQL, "segment", 4),
        (customer_churn_scores, CHURN_FEATURES_SQL, "churn_risk", 1),
        (store_demand_forecast, DEMAND_FEATURES_SQL, "forecast", 1000),
    ],
    ids=["segments", "churn", "forecast"],
)
def test_edge_cases_yield_exact_features_and_bounded_predictions(
    spark, odd_dir, job, facts, learned, highest
):
    result_df = job(spark, odd_dir)
    assert_matches_sql(result_df.drop(learned), facts, odd_dir)
    assert all(
        0 <= value <= highest for (value,) in result_df.select(learned).collect()
    )


@pytest.mark.parametrize(
    ("job", "cut_off", "outcome"),
    [
        (customer_churn_scores, datetime(2025, 10, 1), "churned"),
        (store_demand_forecast, datetime(2025, 11, 3), "actual"),
    ],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, job, cut_off, outcome
):
    with connect(small_dir) as conn:
        train_sales = conn.execute(
            "FROM raw_sales WHERE order_datetime < ?", [cut_off]
        ).fetchall()
    train_only_df = job(spark, write_tables(tmp_path, raw_sales=train_sales))
    assert_same_rows(train_only_df.drop(outcome), job(spark, small_dir).drop(outcome))


def test_segments_are_compact_and_ordered_by_spend(spark, medium_dir):
    segments_pdf = customer_segments(spark, medium_dir).toPandas()
    log_features = np.log1p(
        segments_pdf[["recency_days", "frequency", "monetary"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(segments_pdf["segment"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids["monetary"].is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == segments_pdf["segment"]).mean() >= 0.97
    assert (
        squared_distances[segments_pdf.index, segments_pdf["segment"]].sum()
        <= 0.35 * scaled_features.size
    )


def test_members_with_identical_features_share_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_sales=[make_sale(customer=f"C{i}") for i in range(1, 8)]
    )
    assert rows(customer_segments(spark, data_dir).select("segment")) == [(0,)] * 7


@pytest.mark.parametrize("quantities", [[1], [1, 2], [1, 1, 1, 2, 2, 3, 3]])
def test_one_segment_per_rfm_profile_when_fewer_profiles_than_segments(
    spark, tmp_path, quantities
):
    sales = [
        make_sale(customer=f"C{i}", quantity=quantity)
        for i, quantity in enumerate(quantities, 1)
    ]
    segments_df = customer_segments(spark, write_tables(tmp_path, raw_sales=sales))
    assert [segment for *_, segment in rows(segments_df)] == [
        quantity - 1 for quantity in quantities
    ]


def test_five_rfm_profiles_map_to_five_segments(spark, tmp_path):
    rfm_profiles = [
        (300, 1, "2.00"),
        (0, 1, "20.00"),
        (30, 5, "50.00"),
        (300, 30, "90.00"),
        (0, 40, "900.00"),
    ]
    sales = [
        make_sale(
            customer=f"C{profile}-{member}",
            at=datetime(2025, 12, 1) - timedelta(days=recency_days + visit),
            price=price,
        )
        for profile, (recency_days, frequency, price) in enumerate(rfm_profiles)
        for member in range(6)
        for visit in range(frequency)
    ]
    segments_df = customer_segments(
        spark, write_tables(tmp_path, raw_sales=sales + INVALID_SALES)
    )
    assert rows(segments_df.select("customer_id", "segment")) == [
        (f"C{p}-{m}", p) for p in range(5) for m in range(6)
    ]


def test_lapsed_customers_have_higher_churn_risk(spark, tmp_path):
    weeks_active = {f"C{i}": 52 if i % 2 else 4 + i // 2 for i in range(1, 61)}
    sales = [
        make_sale(customer=member, at=datetime(2025, 1, 1) + timedelta(weeks=week))
        for member, weeks in weeks_active.items()
        for week in range(weeks)
    ]
    scores_pdf = customer_churn_scores(
        spark, write_tables(tmp_path, raw_sales=sales + INVALID_SALES)
    ).toPandas()
    assert (
        len(scores_pdf) == 60
        and compute_roc_auc(scores_pdf["churn_risk"], scores_pdf["churned"]) == 1
    )


def test_churn_scoring_works_after_publish_in_same_session(spark, tmp_path):
    session = spark.newSession()
    CuratedZone(session, str(tmp_path / "zone")).publish(
        {"numbers": session.range(1)}, "parquet"
    )
    sales = [
        make_sale(customer="gone"),
        *(
            make_sale(customer="loyal", at=datetime(2025, month, 20))
            for month in range(1, 13)
        ),
    ]
    scores_df = customer_churn_scores(
        session, write_tables(tmp_path / "tables", raw_sales=sales)
    )
    risks = dict(rows(scores_df.select("customer_id", "churn_risk")))
    assert 0 <= risks["loyal"] < 0.5 < risks["gone"] <= 1


def test_forecast_captures_weekly_seasonality_despite_outlier(spark, tmp_path):
    days = [datetime(2025, 6, 2) + timedelta(days=i) for i in range(26 * 7)]
    sales = [make_sale(at=day) for day in days for _ in range(3 + day.weekday())] + [
        make_sale(at=days[100])
    ] * 2000
    forecast_pdf = store_demand_forecast(
        spark, write_tables(tmp_path, raw_sales=sales + INVALID_SALES)
    ).toPandas()
    assert (
        len(forecast_pdf) == 28
        and (forecast_pdf["forecast"] - forecast_pdf["actual"]).abs().max() < 1.5
    )


def test_churn_risk_beats_recency_baseline_and_is_calibrated(spark, medium_dir):
    scores_pdf = customer_churn_scores(spark, medium_dir).toPandas()
    churned = scores_pdf["churned"]
    assert compute_roc_auc(scores_pdf["churn_risk"], churned) > compute_roc_auc(
        scores_pdf["recency_days"], churned
    )
    assert scores_pdf["churn_risk"].mean() == pytest.approx(churned.mean(), abs=0.1)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    forecast_pdf = store_demand_forecast(spark, medium_dir).toPandas()
    mse = {
        name: ((forecast_pdf[name] - forecast_pdf["actual"]) ** 2).mean()
        for name in ("forecast", "baseline")
    }
    assert mse["forecast"] < 0.8 * mse["baseline"]
    assert forecast_pdf["forecast"].sum() == pytest.approx(
        forecast_pdf["actual"].sum(), rel=0.2
    )


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    train, test = load_train_test_purchases(medium_dir)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        member: set([p for p in best_sellers if p not in purchased][:5])
        for member, purchased in train.items()
    }
    recommended = defaultdict(set)
    for member, _, product in product_recommendations(spark, medium_dir).collect():
        recommended[member].add(product)

    def count_hits(recommendations) -> int:
        return sum(bool(recommendations[member] & test[member]) for member in train)

    assert recommended.keys() == train.keys()
    assert all(
        len(products - train[member]) == 5 and products <= buyer_counts.keys()
        for member, products in recommended.items()
    )
    assert count_hits(recommended) >= 1.5 * count_hits(baseline)


def test_recommendations_are_independent_of_tile_size_and_partitioning(
    spark, strained_spark, small_dir
):
    def get_recommendations(session, tile_size):
        sales_df = read_table(session, small_dir, "raw_sales").dropna(
            subset=["customer_id", "product_id"]
        )
        return rows(recommend(sales_df, tile_size=tile_size))

    assert (
        get_recommendations(spark, 10_000)
        == get_recommendations(strained_spark, 150)
        != []
    )


def test_als_fit_does_not_shuffle_user_normal_equations_or_factors(spark, shuffles):
    num_users = 5000
    ratings_df = spark.range(2 * num_users).selectExpr(
        f"id % {num_users} AS user", "id % 3 AS item", "1D AS rating"
    )
    user_factors_df, item_factors_df = ImplicitALS(iterations=2).fit(ratings_df)
    assert (user_factors_df.count(), item_factors_df.count()) == (num_users, 3)
    assert 0 < shuffles.wide_rows < num_users


def test_recommends_all_unpurchased_products_when_fewer_than_top_n(frame):
    purchased = {"all": "abcd", "some": "ad", "one": "b"}
    purchases_df = frame(
        "customer_id string, product_id string",
        [(member, p) for member in purchased for p in purchased[member]],
    )
    recommendations_pdf = (
        recommend(purchases_df, tile_size=3)
        .toPandas()
        .groupby("customer_id")
        .agg(sorted)
    )
    assert recommendations_pdf["product_id"].to_dict() == {
        "one": ["a", "c", "d"],
        "some": ["b", "c"],
    }
    assert recommendations_pdf["place"].to_dict() == {"one": [1, 2, 3], "some": [1, 2]}


def test_recommends_up_to_five_unpurchased_products_on_edge_cases(spark, odd_dir):
    train, _ = load_train_test_purchases(odd_dir)
    catalogue = set().union(*train.values())
    recommendations = product_recommendations(spark, odd_dir).collect()
    for member, purchased in train.items():
        products = [
            product
            for customer_id, _, product in recommendations
            if customer_id == member
        ]
        assert (
            len(products)
            == len(set(products) & (catalogue - purchased))
            == min(5, len(catalogue - purchased))
        )


def test_recommends_held_out_product_purchased_by_similar_members(frame):
    products_by_group = {
        group: [f"{group} {i}" for i in range(8)] for group in range(12)
    }
    held_out = {
        f"C{group}-{i}": products[i % 8]
        for group, products in products_by_group.items()
        for i in range(16)
    }
    purchases = [
        (member, p)
        for member, target in held_out.items()
        for p in products_by_group[int(target.split()[0])]
        if p != target
    ]
    recommendations_df = recommend(
        frame("customer_id string, product_id string", purchases), places=1
    )
    assert {
        member: product for member, _, product in recommendations_df.collect()
    } == held_out


def test_injected_anomalies_score_highest(spark, tmp_path):
    rng = Random(0)
    normal_variants = [
        {"quantity": 1},
        {"quantity": 2},
        {"quantity": 1, "discount": "5.00"},
        {"quantity": 30},
    ]
    anomalies = [
        make_sale("bulk at half price", quantity=30, discount="150.00"),
        make_sale("hundredfold price", price="1000.00"),
        make_sale("at night", at=datetime(2025, 3, 3, 3)),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_sales=[make_sale(**rng.choice(normal_variants)) for _ in range(800)]
        + anomalies,
    )
    scores_pdf = sale_anomaly_scores(spark, data_dir).toPandas().set_index("sale_id")
    assert (
        scores_pdf["anomaly_score"].drop("V1").min()
        > 2 * scores_pdf.loc["V1", "anomaly_score"].max()
    )
    assert scores_pdf.loc["bulk at half price", "rarest_mix"] == "quantity_and_discount"


def test_every_edge_case_sale_gets_anomaly_score(spark, odd_dir):
    scores = sale_anomaly_scores(spark, odd_dir).toPandas()["anomaly_score"]
    assert (
        len(scores) == len(make_edge_case_tables()["raw_sales"]) and (scores >= 0).all()
    )


def test_fuzzy_match_links_spelling_variants(spark, tmp_path):
    # These customer records are synthetic.
    customers = [
        customer("C01", "José", "D'Ávila"),
        customer("C01", "José", "D'Ávila"),
        customer("C02", " JOSE\u0301", "davila", city="EASTWICK"),
        customer("C03", "Mariana", "Teller"),
        customer("C04", "Mraiana", "Teller", city=None),
        customer("C05", "Ruben", "Oakes", "ro@mail.example"),
        customer("C06", None, None, " RO@mail.example"),
        customer("C07", "Ruben", "Oakes", city="Farhaven"),
        customer("C08", "", "", "no address"),
        customer("C09", "", "", "no address"),
        customer(None, "Mariana", "Teller"),
    ]
    matches_df = customer_fuzzy_match(
        spark, write_tables(tmp_path, raw_customers=customers)
    )
    assert rows(matches_df.select("customer_id_a", "customer_id_b")) == [
        ("C01", "C02"),
        ("C03", "C04"),
        ("C05", "C06"),
    ]


def test_match_count_is_linear_for_identical_names(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_customers=[customer(f"C{i}") for i in range(500)]
    )
    assert customer_fuzzy_match(spark, data_dir).count() == 499


def test_same_name_in_other_city_does_not_suppress_match(spark, tmp_path):
    # These customer records are synthetic.
    cities = {"C1": "Manaus", "C2": "Curitiba", "C3": "Curitba"}
    customers = [
        customer(code, "Maria", "Silva", city=city) for code, city in cities.items()
    ]
    matches_df = customer_fuzzy_match(
        spark, write_tables(tmp_path, raw_customers=customers)
    )
    assert rows(matches_df.select("customer_id_a", "customer_id_b")) == [("C2", "C3")]


def test_all_brute_force_matches_are_linked_directly_or_transitively(
    spark, frame, tmp_path
):
    # These customer records and their typos are synthetic.
    rng = Random(0)

    def generate_word(length: int) -> str:
        return "".join(rng.choices("aeilmnorst", k=length))

    def add_typos(text: str) -> str:
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + generate_word(rng.randint(0, 1))
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    names = [generate_word(rng.choice([4, 9, 30])) for _ in range(50)]
    cities = [generate_word(8) for _ in range(5)]
    customers = []
    for i in range(300):
        name = rng.choice(names)
        email = rng.choice([None, f"{add_typos(name)}{rng.randint(1, 3)}@mail.example"])
        city = None if rng.random() < 0.1 else add_typos(rng.choice(cities))
        customers.append(customer(f"C{i:03d}", "", add_typos(name), email, city))
    data_dir = write_tables(tmp_path, raw_customers=customers)

    records_df = normalize_records(read_table(spark, data_dir, "raw_customers"))
    schema = ", ".join(
        f"{name}_{side} string" for side in "ab" for name in records_df.columns
    )
    all_pairs_df = frame(schema, [a + b for a, b in combinations(rows(records_df), 2)])
    expected_pairs = {row[:2] for row in rows(select_best_matches(all_pairs_df))}
    actual_pairs = {row[:2] for row in rows(customer_fuzzy_match(spark, data_dir))}
    components = {row[0]: {row[0]} for row in customers}
    for a, b in actual_pairs:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    assert len(expected_pairs) > 200 and actual_pairs <= expected_pairs
    assert all(b in components[a] for a, b in expected_pairs)
