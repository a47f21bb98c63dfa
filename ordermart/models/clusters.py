"""Cluster customers by recency, frequency and revenue (RFM) using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.facts import filter_dated
from ordermart.operators.reports import revenue
from ordermart.session import materialize, run_concurrently

MEASURES = ("recency_days", "order_count", "revenue")
# Try several seeds: one run can converge to a poor local optimum, such as a single-outlier cluster.
SEEDS = (1, 2, 3, 4)
MAX_ITERATIONS = 50
# Stop once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01


def compute_rfm_measures(order_facts: DataFrame) -> DataFrame:
    """Compute `MEASURES` per customer. Recency is relative to the latest order of any customer."""
    per_customer = materialize(
        filter_dated(order_facts)
        .where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max("order_date_key").alias("last_day"),
            F.count("*").alias("order_count"),
            revenue(),
        )
    )
    recency = F.datediff(per_customer.agg(F.max("last_day")).scalar(), "last_day")
    return per_customer.withColumn("recency_days", recency).select(
        "customer_id", *MEASURES
    )


def cluster_customers(order_facts: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each customer's `MEASURES` and assigned `cluster`.

    The measures are log-transformed and standardised, so that neither their scale nor a few very
    large customers dominate the clustering.
    """
    customers = compute_rfm_measures(order_facts)
    log_measures = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]
    stats = customers.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_measures)
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("cluster", F.lit(0))
    scaled = [
        (x - mean) / stddev
        for x, (mean, stddev) in zip(log_measures, stats, strict=True)
        if stddev
    ]
    features = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    kmeans = KMeans(
        k=num_clusters, maxIter=MAX_ITERATIONS, tol=TOLERANCE, predictionCol="cluster"
    )
    fit_jobs = [partial(kmeans.copy().setSeed(seed).fit, features) for seed in SEEDS]
    best_model = min(
        run_concurrently(features.sparkSession, *fit_jobs),
        key=lambda m: m.summary.trainingCost,
    )
    return best_model.transform(features).drop("features")
