"""Estimate the probability that an order is returned using logistic regression."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.facts import DELIVERED, RETURNED
from ordermart.session import materialize

NUM_FEATURES = 1 << 12
FEATURE_COLUMNS = (
    "channel",
    "payment_method",
    "customer_segment",
    "top_discount",
    "mean_discount",
    "size",
)
DISCOUNT_STEP = 5
REGULARIZATION = 1e-4
MAX_ITERATIONS = 15


def score_returns(headers: DataFrame, lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on delivered and returned orders placed before `cutoff`, and score the later ones."""
    hasher = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="traits", outputCol="features"
    )
    orders = materialize(
        hasher.transform(_build_order_features(headers, lines)).drop("traits")
    )
    training_orders = orders.where(F.col("order_date") < cutoff)
    scoring_orders = orders.where(F.col("order_date") >= cutoff)
    if training_orders.select("returned").distinct().count() < 2:
        return scoring_orders.select(
            "order_id", "returned", F.lit(None).cast("double").alias("risk")
        )
    # Disable standardisation so that regularisation prevents overfitting to rare features.
    estimator = LogisticRegression(
        maxIter=MAX_ITERATIONS, regParam=REGULARIZATION, standardization=False
    )
    model = estimator.fit(
        training_orders.withColumn("label", F.col("returned").cast("double"))
    )
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(scoring_orders).select(
        "order_id", "returned", risk.alias("risk")
    )


def _build_order_features(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Label each delivered or returned order and add the features known when it was placed."""
    # Hash before collecting to cap each order's category set at NUM_FEATURES values.
    category_bucket = F.pmod(F.hash(F.lower(F.trim("category"))), NUM_FEATURES)
    basket_features = lines.groupBy("order_id").agg(
        F.floor(F.max("discount_pct") / DISCOUNT_STEP).alias("top_discount"),
        F.floor(F.avg("discount_pct") / DISCOUNT_STEP).alias("mean_discount"),
        F.floor(F.log2(F.count("*"))).alias("size"),
        F.collect_set(category_bucket).alias("categories"),
    )
    scalar_tokens = [_feature_token(name, name) for name in FEATURE_COLUMNS]
    tokens = F.concat(
        F.array(*scalar_tokens),
        F.transform("categories", lambda c: _feature_token("category", c)),
    )
    return (
        headers.where(F.col("status").isin(DELIVERED, RETURNED))
        .join(basket_features, "order_id")
        .select(
            "order_id",
            "order_date",
            (F.col("status") == RETURNED).alias("returned"),
            tokens.alias("traits"),
        )
    )


def _feature_token(name: str, value: Column | str) -> Column:
    return F.concat_ws("=", F.lit(name), value)
