"""Queries that return estimates from sketches and machine learning models."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import star
from ordermart.models import recommendations
from ordermart.models.categories import predict_categories
from ordermart.models.clusters import cluster_customers
from ordermart.models.forecast import forecast_revenue
from ordermart.models.returns import score_returns
from ordermart.operators import facts, products, sketches
from ordermart.plans.output import cast_decimals_to_double
from ordermart.plans.sales import SalesDatasets
from ordermart.sources.warehouse import Warehouse

# Train/test cutoffs: each model trains on earlier data, and the rest is held out for testing.
RETURNS_SCORED_FROM = datetime(2024, 1, 1, tzinfo=UTC)
RECOMMENDED_FROM = datetime(2024, 7, 1, tzinfo=UTC)
FORECAST_FROM = date(2024, 9, 1)


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct active customers per month, quarter and year."""
    orders = facts.delivered(SalesDatasets(spark, data_dir).headers)
    warehouse = Warehouse(spark, out_dir)
    warehouse.overwrite(
        star.MONTHLY_CUSTOMER_SKETCHES, sketches.monthly_customer_sketches(orders)
    )
    return sketches.active_customers(warehouse.read(star.MONTHLY_CUSTOMER_SKETCHES))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of delivered order value per channel."""
    return sketches.order_value_quantiles(
        SalesDatasets(spark, data_dir).delivered_orders
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear on at least 0.5% of order lines, with estimated counts."""
    return sketches.frequent_products(SalesDatasets(spark, data_dir).lines)


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing product categories with a model trained on product names."""
    return predict_categories(
        products.dim_product(SalesDatasets(spark, data_dir).lines)
    )


def return_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETURNS_SCORED_FROM
) -> DataFrame:
    """Predict the return probability for each order placed at or after `cutoff`."""
    sales = SalesDatasets(spark, data_dir)
    return score_returns(sales.headers, sales.lines, cutoff)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five clusters by recency, order count and revenue (RFM)."""
    return cast_decimals_to_double(
        cluster_customers(SalesDatasets(spark, data_dir).delivered_orders)
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, first_month: date = FORECAST_FROM
) -> DataFrame:
    """Forecast three months of delivered revenue per channel, with actuals and a naive baseline."""
    return forecast_revenue(
        SalesDatasets(spark, data_dir).delivered_orders, first_month
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = RECOMMENDED_FROM
) -> DataFrame:
    """Recommend ten new products per customer, based on delivered orders placed before `cutoff`."""
    training_lines = SalesDatasets(spark, data_dir).delivered_lines.where(
        F.col("order_date") < cutoff
    )
    return recommendations.recommend(
        recommendations.distinct_purchases(training_lines),
        products.dim_product(training_lines),
    )
