"""Group category labels that are used for the same products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import UNKNOWN
from ordermart.operators.components import connected_components
from ordermart.operators.products import product_categories
from ordermart.operators.skew import salted_join
from ordermart.session import materialize


def label_groups(lines: DataFrame) -> DataFrame:
    """Return each label with the size and most common label of its connected component."""
    product_labels = product_categories(lines.where("product_id != ''"))
    valid_labels = materialize(product_labels).where(
        ~F.col("category").isin(UNKNOWN, "")
    )
    # Linking a product's labels to its minimum label gives the same components as all pairs would.
    anchors = valid_labels.groupBy("product_id").agg(F.min("category").alias("anchor"))
    edges = salted_join(valid_labels, anchors, ["product_id"], "category").select(
        "category", "anchor"
    )
    labels = materialize(
        valid_labels.groupBy("category")
        .agg(F.count("*").alias("product_count"))
        .join(connected_components(edges).toDF("category", "root"), "category", "left")
        .withColumn("root", F.coalesce("root", "category"))
    )
    groups = labels.groupBy("root").agg(
        F.min_by("category", F.struct(-F.col("product_count"), "category")).alias(
            "group_label"
        ),
        F.count("*").alias("group_size"),
    )
    return salted_join(labels, groups, ["root"], "category").drop("root")
