"""Test approximate queries against exact results and evaluate models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest

from ordermart.models.categories import predict_categories
from ordermart.models.forecast import forecast_revenue
from ordermart.plans import estimates
from ordermart.plans.catalog import named_queries
from ordermart.plans.dimensions_sql import DIM_PRODUCT
from ordermart.plans.sales_sql import FACT_CTES
from tests.support import (
    assert_same_rows,
    at,
    frame,
    run_sql,
    collect_tuples,
    write_tables,
)

ESTIMATE_QUERIES = [
    query
    for query in named_queries().values()
    if query.__module__ == estimates.__name__
]


@pytest.fixture(params=["large", "awkward"])
def tables(request, spark, data_root):
    """Return a data directory and whether its dataset is large enough to measure model accuracy."""
    if request.param == "large":
        return str(data_root / "sf0.1"), True
    request.getfixturevalue("cluster_like")
    return request.getfixturevalue("awkward_dir"), False


def run_exact_query(data_dir, statement):
    return run_sql(data_dir, f"WITH {FACT_CTES} {statement}")


def test_approx_active_customers_is_within_tolerance(spark, tables):
    data_dir, _ = tables
    expected = run_exact_query(
        data_dir,
        """SELECT year(order_date) y, quarter(order_date) q, month(order_date) m, count(*),
            count(DISTINCT customer_id)
        FROM order_headers
        WHERE status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY ROLLUP (y, q, m)""",
    )
    actual = {
        row[1:4]: row[4:]
        for row in collect_tuples(estimates.approx_active_customers(spark, data_dir))
    }
    assert len(actual) == expected.num_rows
    for *period, order_count, customer_count in collect_tuples(expected):
        assert actual[tuple(period)] == (
            order_count,
            pytest.approx(customer_count, rel=0.03),
        )


def test_approx_order_value_quantiles_are_within_rank_error(spark, tables):
    data_dir, _ = tables
    order_values = defaultdict(list)
    order_values_sql = "SELECT coalesce(channel, 'Unknown'), sum(usd) FROM delivered GROUP BY 1, order_id"
    for channel, value in collect_tuples(run_exact_query(data_dir, order_values_sql)):
        order_values[channel].append(float(value))
    actual = collect_tuples(estimates.approx_order_value_quantiles(spark, data_dir))
    expected_keys = [
        (channel, percentile)
        for channel in sorted(order_values)
        for percentile in (50, 90, 99)
    ]
    assert sorted(row[:2] for row in actual) == expected_keys
    for channel, percentile, count, estimate in actual:
        assert count == len(order_values[channel])
        assert (
            sum(v <= estimate for v in order_values[channel])
            >= count * (percentile - 0.5) / 100 - 1
        )
        assert (
            sum(v < estimate for v in order_values[channel])
            <= count * (percentile + 0.5) / 100 + 1
        )


def test_approx_frequent_products_are_within_error_bounds(spark, tables):
    data_dir, _ = tables
    counts_sql = """SELECT product_id, count(*) FROM order_lines
        WHERE product_id IS NOT NULL GROUP BY 1"""
    counts = dict(collect_tuples(run_exact_query(data_dir, counts_sql)))
    total = sum(counts.values())
    actual = collect_tuples(estimates.approx_frequent_products(spark, data_dir))
    assert {p for p, count in counts.items() if count >= total * 0.005} <= {
        row[0] for row in actual
    }
    for product, estimate, line_count in actual:
        assert line_count == total and counts[product] >= total * 0.004
        assert abs(estimate - counts[product]) <= math.ceil(total / 1000)


def test_predicts_categories_for_held_out_products(spark, tables):
    data_dir, is_large = tables
    predictions = collect_tuples(estimates.category_prediction(spark, data_dir))
    products = dict(
        collect_tuples(run_sql(data_dir, DIM_PRODUCT), "product_id", "category")
    )
    labeled = {p: c for p, c in products.items() if c not in ("Unknown", "")}
    training = {p: c for p, c in labeled.items() if not p.endswith(("0", "1"))}
    assert sorted(row[0] for row in predictions) == sorted(
        products.keys() - training.keys()
    )
    assert {row[3] for row in predictions} <= set(training.values())
    if is_large:
        ((majority_class, _),) = Counter(training.values()).most_common(1)
        test_pairs = [
            (actual, predicted)
            for _, role, actual, predicted in predictions
            if role == "test"
        ]
        model_correct = sum(actual == predicted for actual, predicted in test_pairs)
        baseline_correct = sum(actual == majority_class for actual, _ in test_pairs)
        assert model_correct >= 4 * baseline_correct


def test_category_prediction_handles_many_classes_and_out_of_vocabulary_names(spark):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    training = [
        (f"{n}x", f"plain {n}".translate(digits_to_letters), f"C{n:04}")
        for n in range(3_000)
    ]
    training += [("y", "lamp", "C2000"), ("z", None, "C2000")]
    training += [("u", "twin", "Left"), ("v", "twin", "Right")]
    expected = {
        "PLAIN bcde!": "C1234",
        "twin": "Left",
        "unheard": "C2000",
        None: "C2000",
    }
    unlabeled = [(str(name), name, "Unknown") for name in expected]
    schema = "product_id STRING, product_name STRING, category STRING"
    predictions_df = predict_categories(frame(spark, schema, training + unlabeled))
    predicted = dict(collect_tuples(predictions_df, "product_id", "predicted_category"))
    assert predicted == {str(name): category for name, category in expected.items()}


def test_returned_orders_get_higher_risk_scores(spark, tables):
    data_dir, is_large = tables
    scored = estimates.return_risk_model(spark, data_dir).toArrow()
    labels_sql = """SELECT DISTINCT order_id, status = 'Returned' AS returned FROM facts
        WHERE status IN ('Delivered', 'Returned') AND order_date_key >= '2024-01-01'"""
    assert_same_rows(scored.drop_columns("risk"), run_exact_query(data_dir, labels_sql))
    risk, returned = (scored[name].to_numpy() for name in ("risk", "returned"))
    assert ((risk >= 0) & (risk <= 1)).all()
    if is_large:
        non_returned_scores = np.sort(risk[~returned])
        auc = np.searchsorted(non_returned_scores, risk[returned]).mean() / len(
            non_returned_scores
        )
        assert auc >= 0.66
        assert risk.mean() == pytest.approx(returned.mean(), rel=0.15)


def test_clusters_are_compact(spark, tables):
    data_dir, is_large = tables
    result = estimates.customer_clusters(spark, data_dir).toArrow()
    rfm_sql = """SELECT customer_id,
            max(max(order_date_key)) OVER () - max(order_date_key) AS recency_days,
            count(DISTINCT order_id) AS order_count, sum(usd)::DOUBLE AS revenue
        FROM delivered WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1"""
    assert_same_rows(result.drop_columns("cluster"), run_exact_query(data_dir, rfm_sql))
    cluster_ids = result["cluster"].to_numpy()
    assert set(cluster_ids) == set(range(5))
    if is_large:
        log_features = np.log1p(
            np.maximum(
                collect_tuples(result, "recency_days", "order_count", "revenue"), 0
            )
        )
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        centroids = np.array([points[cluster_ids == k].mean(axis=0) for k in range(5)])
        nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        unexplained_variance = ((points - centroids[cluster_ids]) ** 2).sum() / (
            points**2
        ).sum()
        assert (nearest == cluster_ids).mean() >= 0.97 and unexplained_variance <= 0.35


def test_forecast_outperforms_monthly_mean_baseline(spark, tables):
    data_dir, is_large = tables
    result = estimates.revenue_forecast(spark, data_dir).toArrow()
    expected_sql = """, monthly AS (
            SELECT coalesce(channel, 'Unknown') AS channel,
                strftime(order_date_key, '%Y-%m') AS sales_month, sum(usd)::DOUBLE AS usd
            FROM delivered GROUP BY 1, 2),
        past AS (FROM monthly WHERE sales_month < '2024-09')
        SELECT channel, sales_month, coalesce(usd, 0) AS actual_revenue, baseline_revenue FROM (
            SELECT channel, unnest(['2024-09', '2024-10', '2024-11']) AS sales_month,
                sum(usd) / (SELECT count(DISTINCT sales_month) FROM past) AS baseline_revenue
            FROM past GROUP BY 1) LEFT JOIN monthly USING (channel, sales_month)"""
    assert_same_rows(
        result.drop_columns("forecast_revenue"), run_exact_query(data_dir, expected_sql)
    )
    forecast, actual, baseline = (column.to_numpy() for column in result.columns[2:])
    assert np.isfinite(forecast).all()
    if is_large:
        relative_mae = np.abs(forecast - actual).sum() / np.abs(baseline - actual).sum()
        assert relative_mae <= 0.6


def test_forecast_extrapolates_trend_and_seasonality_despite_outlier(spark):
    sales = [
        (channel, date(2020 + year, month, 9), scale * (10 + month) * 1.5**year)
        for channel, scale in [("Web", 3), (None, 1)]
        for year in range(4)
        for month in range(1, 13)
    ]
    schema = "channel STRING, order_date_key DATE, line_revenue_usd DOUBLE"
    facts_df = frame(spark, schema, [*sales, ("Web", date(2023, 1, 1), 1e9)])
    forecast_df = forecast_revenue(facts_df, date(2024, 1, 1), 2).orderBy(
        "channel", "sales_month"
    )
    expected = [
        scale * seasonal_factor * 1.5**4
        for scale in (1, 3)
        for seasonal_factor in (11, 12)
    ]
    assert [
        amount for (amount,) in collect_tuples(forecast_df, "forecast_revenue")
    ] == pytest.approx(expected)


def test_recommendations_outperform_popularity_baseline(spark, tables):
    data_dir, is_large = tables
    training = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    purchases_sql = """SELECT customer_id, product_id, order_date_key < '2024-07-01' FROM delivered
        WHERE product_id != '' AND customer_id IS NOT NULL AND order_date IS NOT NULL"""
    for customer, product, is_training in collect_tuples(
        run_exact_query(data_dir, purchases_sql)
    ):
        (training if is_training else holdout)[customer].add(product)
    for customer, rank, product in collect_tuples(
        estimates.product_recommendations(spark, data_dir)
    ):
        recommended[customer][product] = rank
    buyer_counts = Counter(
        product for purchased in training.values() for product in purchased
    )
    assert recommended.keys() <= training.keys()
    for customer, purchased in training.items():
        expected_count = min(10, len(buyer_counts) - len(purchased))
        assert sorted(recommended[customer].values()) == list(
            range(1, expected_count + 1)
        )
        assert all(
            product in buyer_counts and product not in purchased
            for product in recommended[customer]
        )
    if is_large:
        popular = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        hits = sum(
            not holdout[customer].isdisjoint(recommended[customer])
            for customer in training
        )
        baseline_hits = sum(
            not holdout[customer].isdisjoint(
                islice((p for p in popular if p not in purchased), 10)
            )
            for customer, purchased in training.items()
        )
        assert hits >= 1.1 * baseline_hits


@pytest.mark.parametrize("query", ESTIMATE_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_tuples(query(spark, empty_dir)) == []


def test_models_handle_insufficient_training_data(spark, tmp_path):
    order_date = at("2024-02-01")
    header = {
        "order_id": "O",
        "customer_id": "C",
        "status": "Delivered",
        "order_date": order_date,
    }
    line = {"line_id": 1, "order_id": "O", "product_id": "P"}
    data_dir = write_tables(tmp_path, order_headers=[header], order_lines=[line])
    predicted = collect_tuples(estimates.category_prediction(spark, data_dir))
    assert predicted == [("P", "unknown", "Unknown", None)]
    assert collect_tuples(estimates.return_risk_model(spark, data_dir)) == [
        ("O", False, None)
    ]
    assert collect_tuples(estimates.customer_clusters(spark, data_dir)) == [
        ("C", 0, 1, 0, 0)
    ]
    assert (
        collect_tuples(estimates.revenue_forecast(spark, data_dir), "forecast_revenue")
        == [(0,)] * 3
    )
    assert collect_tuples(estimates.product_recommendations(spark, data_dir)) == []
