"""Predict product categories from product names with multinomial naive Bayes.

The model consists of two count tables joined to the product names, so it scales to any number of
words and categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import UNKNOWN
from ordermart.session import materialize

SMOOTHING = 0.05
HOLDOUT_SUFFIXES = ("0", "1")

# Logs are summed as integer multiples of this unit so that summation order cannot affect ties.
LOG_UNIT = 1e-9


def predict_categories(products_df: DataFrame) -> DataFrame:
    """Predict categories for unlabelled products and a 20% holdout of the labelled ones.

    The `role` column marks these as 'unknown' and 'test'; use the 'test' rows to estimate accuracy.
    Each product gets the most probable category that shares a word with its name, falling back to
    the most frequent category. Ties are broken by category in ascending order.
    """
    role = (
        F.when(F.col("category").isin(UNKNOWN, ""), "unknown")
        .when(F.right("product_id", F.lit(1)).isin(*HOLDOUT_SUFFIXES), "test")
        .otherwise("train")
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("product_name"), F.lit(r"\p{L}+"), 0)
    )
    tokenized_df = materialize(
        products_df.withColumns({"role": role, "words": F.sort_array(words)})
    )
    train_df = tokenized_df.where("role = 'train'")
    inference_df = tokenized_df.where("role != 'train'")
    category_stats_df = materialize(
        train_df.groupBy("category").agg(
            F.count("*").alias("products"), F.sum(F.size("words")).alias("uses")
        )
    )
    most_frequent_category = category_stats_df.agg(
        _argmax_category(F.col("products"))
    ).scalar()
    predictions_df = materialize(
        _predict_best_category(
            inference_df.select("words").distinct(), train_df, category_stats_df
        )
    )
    return inference_df.join(predictions_df, "words", "left").select(
        "product_id",
        "role",
        "category",
        F.coalesce("best", most_frequent_category).alias("predicted_category"),
    )


def _predict_best_category(
    names_df: DataFrame, train_df: DataFrame, category_stats_df: DataFrame
) -> DataFrame:
    """Predict the `best` category for each `words` array, ignoring out-of-vocabulary words."""
    word = F.explode("words").alias("word")
    word_counts_df = materialize(
        train_df.select("category", word).groupBy("word", "category").count()
    )
    vocabulary_df = materialize(word_counts_df.select("word").distinct())
    known_words_df = (
        names_df.select("words", word)
        .join(vocabulary_df, "word")
        .groupBy("words")
        .agg(F.collect_list("word").alias("known"))
        .select(
            "words", F.size("known").alias("n_known"), F.explode("known").alias("word")
        )
    )
    # Score every word as unseen in the category, then add the log-probability gain for seen words.
    unseen_log_prob = _fixed_point_log(
        SMOOTHING / (F.col("uses") + SMOOTHING * vocabulary_df.count())
    )
    log_prob_gain = F.sum(_fixed_point_log(1 + F.col("count") / SMOOTHING)).alias(
        "gain"
    )
    return (
        known_words_df.join(word_counts_df, "word")
        .groupBy("words", "n_known", "category")
        .agg(log_prob_gain)
        .join(category_stats_df, "category")
        .groupBy("words")
        .agg(
            _argmax_category(
                _fixed_point_log(F.col("products"))
                + F.col("n_known") * unseen_log_prob
                + F.col("gain")
            )
        )
    )


def _argmax_category(score: Column) -> Column:
    return F.min_by("category", F.struct(-score, "category")).alias("best")


def _fixed_point_log(value: Column) -> Column:
    return F.floor(F.log(value) / LOG_UNIT)
