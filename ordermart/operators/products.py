"""Build the product dimension and resolve its category labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import UNKNOWN, clean_category


def product_names(lines: DataFrame) -> DataFrame:
    """Return each product's name from its first staged line, falling back to its ID if null."""
    resolved_name = F.coalesce(F.min_by("product_name", "line_id"), "product_id")
    variants = _distinct_product_variants(lines, "product_name")
    return variants.groupBy("product_id").agg(resolved_name.alias("product_name"))


def dim_product(lines: DataFrame) -> DataFrame:
    """Build the product dimension with one name and one category per product.

    Picks the most frequent cleaned category across distinct raw (name, category) pairs, regardless
    of line count. Ties go to the label that sorts first. Names are resolved as in `product_names`.
    """
    category_counts = (
        _distinct_product_variants(lines, "product_name", "category")
        .groupBy("product_id", clean_category("category").alias("category"))
        .agg(
            F.count("*").alias("votes"),
            F.min(F.struct("line_id", "product_name")).alias("first"),
        )
    )
    return category_counts.groupBy("product_id").agg(
        F.coalesce(F.min("first")["product_name"], "product_id").alias("product_name"),
        F.min_by("category", F.struct(-F.col("votes"), "category")).alias("category"),
    )


def placeholder_products(facts: DataFrame) -> DataFrame:
    """Build a placeholder dimension for when staged lines, and thus names, are unavailable."""
    ids = facts.select("product_id").dropna().distinct()
    return ids.withColumns(
        {"product_name": F.col("product_id"), "category": F.lit(UNKNOWN)}
    )


def product_categories(lines: DataFrame) -> DataFrame:
    """Return the distinct (product, cleaned category) pairs."""
    # Without the filter, Spark merges the two aggregations and runs the cleanup on every line.
    variants = _distinct_product_variants(lines, "category").where(
        F.isnotnull("line_id")
    )
    return variants.select(
        "product_id", clean_category("category").alias("category")
    ).distinct()


def category_conflicts(lines: DataFrame) -> DataFrame:
    """Return products with multiple cleaned categories, with those categories as a sorted array."""
    return (
        product_categories(lines)
        .groupBy("product_id")
        .agg(
            F.sort_array(F.collect_list("category")).alias("category_variants"),
            F.count("*").cast("int").alias("variant_count"),
        )
        .where("variant_count > 1")
    )


def apply_corrections(products: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Upsert products with the latest non-null name and category from the feed (SCD Type 1).

    The `action` column records whether a product was 'inserted', 'updated' or 'kept'.
    """
    arrival_key = F.struct("feed_id", "line_pos")
    corrections = (
        feed_lines.where(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            F.max_by(
                "product_name", F.when(F.isnotnull("product_name"), arrival_key)
            ).alias("name"),
            F.max_by("category", F.when(F.isnotnull("category"), arrival_key)).alias(
                "label"
            ),
        )
    )
    existing = products.withColumn("is_stored", F.lit(True))
    name = F.coalesce("name", "product_name", "product_id")
    cleaned_label = F.when(F.isnotnull("label"), clean_category("label"))
    category = F.coalesce(cleaned_label, "category", F.lit(UNKNOWN))
    unchanged = (name == F.col("product_name")) & (category == F.col("category"))
    action = (
        F.when(F.isnull("is_stored"), "inserted")
        .when(unchanged, "kept")
        .otherwise("updated")
    )
    return existing.join(corrections, "product_id", "full").select(
        "product_id",
        name.alias("product_name"),
        category.alias("category"),
        action.alias("action"),
    )


def _distinct_product_variants(lines: DataFrame, *attributes: str) -> DataFrame:
    """Return distinct combinations of product and `attributes`, each with its lowest line ID."""
    product_lines = lines.where(F.isnotnull("product_id"))
    return product_lines.groupBy("product_id", *attributes).agg(
        F.min("line_id").alias("line_id")
    )
