"""Predict missing product categories from the words in product names.

The model is multinomial naive Bayes, stored as a table of counts per word and category and applied with a join, so it
scales to any number of words and categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    log,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from starcart.functions.text import has_text
from starcart.model import UNKNOWN_CATEGORY
from starcart.operators.skew import lookup_join
from starcart.workspace import checkpoint

SMOOTHING = 0.3

# Use decimals so that sums of log odds do not depend on row order.
_LOG_ODDS_TYPE = "DECIMAL(12,8)"


def predict_categories(catalog: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Return one row per named product with its `known_category`, dataset split (`role`) and `predicted_category`.

    The role is 'unlabeled' if there is no known category, 'test' if the `sku` is `held_out` for evaluation, and
    'train' otherwise. The prediction is the most likely category that shares a word with the name, falling back to
    the majority class. Predictions are null only if the training set is empty.
    """
    products = _prepare_products(catalog, lit(False) if held_out is None else held_out)
    words = array_distinct(regexp_extract_all(lower("name"), lit(r"[\p{L}\p{M}]+"), 0))
    tokenized_df = checkpoint(products.withColumn("words", words))
    train_df = tokenized_df.filter(col("role") == "train").select(
        col("known_category").alias("category"), "words"
    )
    category_stats = train_df.groupBy("category").agg(
        count("*").alias("products"), F.sum(array_size("words")).alias("length")
    )

    majority_category = category_stats.agg(_argmax_category("products")).scalar()
    predictions = lookup_join(
        tokenized_df,
        _classify_names(
            tokenized_df.select("name", "words").distinct(), train_df, category_stats
        ),
        "name",
        "left",
    )
    return predictions.select(
        *products.columns,
        coalesce("category", majority_category).alias("predicted_category"),
    )


def _prepare_products(catalog: DataFrame, held_out: Column) -> DataFrame:
    name, category = col("name"), col("category")
    return (
        catalog.filter(has_text(col("sku")))
        .groupBy("sku")
        .agg(
            F.min(when(has_text(name), name)).alias("name"),
            F.min(when(~category.isin("", UNKNOWN_CATEGORY), category)).alias(
                "known_category"
            ),
        )
        .filter(name.isNotNull())
        .withColumn(
            "role",
            when(isnull("known_category"), "unlabeled")
            .when(held_out, "test")
            .otherwise("train"),
        )
    )


def _classify_names(
    names: DataFrame, train_df: DataFrame, category_stats: DataFrame
) -> DataFrame:
    """Predict each name's `category`. Counts can be sparse because all words unseen in a category have equal weight."""
    word_counts = checkpoint(
        train_df.select("category", explode("words").alias("word"))
        .groupBy("word", "category")
        .count()
    )
    matches = names.select("name", explode("words").alias("word")).join(
        word_counts, "word"
    )
    log_odds_sum = F.sum(log1p(col("count") / SMOOTHING).cast(_LOG_ODDS_TYPE)).alias(
        "gain"
    )
    known_word_counts = matches.groupBy("name").agg(
        count_distinct("word").alias("known_words")
    )

    vocab_size = word_counts.agg(count_distinct("word")).scalar()
    score = (
        log("products")
        + col("gain")
        - col("known_words") * log(col("length") / SMOOTHING + vocab_size)
    )
    candidates = lookup_join(
        matches.groupBy("name", "category")
        .agg(log_odds_sum)
        .join(known_word_counts, "name"),
        category_stats,
        "category",
    )
    return (
        candidates.withColumn("score", score)
        .groupBy("name")
        .agg(_argmax_category("score").alias("category"))
    )


def _argmax_category(metric_column: str) -> Column:
    """Aggregate to the category with the highest `metric_column`, breaking ties by ascending category name."""
    return min_by("category", struct(-col(metric_column), "category"))
