"""Predict an article's subcategory from the words in its description."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    right,
    when,
)

from tillbook.functions.amounts import sum_columns
from tillbook.functions.text import deterministic_max_by
from tillbook.operators.joins import aggregate_for_join, prepare_lookup
from tillbook.workspace import materialize

log = logging.getLogger(__name__)

# Articles whose code ends in one of these digits are held out of training to measure accuracy.
HOLDOUT_SUFFIXES = ("0", "5")
# Minimum share of a word's occurrences a subcategory needs to get its vote. This caps each word at ten votes.
_MIN_WORD_SHARE = 0.1


def predict_subcategories(raw_sales: DataFrame) -> DataFrame:
    """Return each article's most frequent description and subcategory, ``data_split`` and ``predicted_subcat``."""
    articles = materialize(build_article_catalogue(raw_sales))
    train_df = articles.filter("data_split = 'train' AND article_desc IS NOT NULL")
    predictions = prepare_lookup(
        classify(articles.select("article_desc").dropna().distinct(), train_df)
    )
    result = articles.join(predictions, "article_desc", "left").select(
        *articles.columns, "predicted_subcat"
    )
    log.info(
        "subcategory proposals, accuracy on held-out articles: %s",
        compute_holdout_accuracy(result),
    )
    return result


def build_article_catalogue(raw_sales: DataFrame) -> DataFrame:
    """Return the most frequent description and subcategory for each article, with its ``data_split``."""

    def most_frequent(field: str):
        return deterministic_max_by(
            "value",
            when((col("field") == field) & col("value").isNotNull(), col("count")),
        )

    split = (
        when(col("known_subcat").isNull(), "unlabelled")
        .when(right("article_code", lit(1)).isin(*HOLDOUT_SUFFIXES), "test")
        .otherwise("train")
    )
    return (
        raw_sales.dropna(subset="article_code")
        .unpivot("article_code", ["article_desc", "subcat"], "field", "value")
        .groupBy("article_code", "field", "value")
        .count()
        .groupBy("article_code")
        .agg(
            most_frequent("article_desc").alias("article_desc"),
            most_frequent("subcat").alias("known_subcat"),
        )
        .withColumn("data_split", split)
    )


def classify(descriptions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Predict a subcategory for each description by a weighted vote of its words.

    The weight is the squared share of the word's occurrences in that subcategory, so product nouns outweigh brands
    and pack sizes, which occur everywhere. Descriptions with no known word fall back to the most frequent subcategory.
    """
    word_counts = materialize(
        _explode_words(train_df).groupBy("word", "known_subcat").count()
    )
    word_totals = aggregate_for_join(
        word_counts, ["word"], F.sum("count").alias("uses")
    )
    # Smooth by adding one to the denominator, so a word seen only once does not get full confidence.
    vote_weight = expr("CAST(pow(count / (uses + 1), 2) AS decimal(16,15)) AS vote")
    informative_words = word_counts.join(word_totals, "word").filter(
        col("count") >= col("uses") * _MIN_WORD_SHARE
    )
    top_subcats = (
        _explode_words(descriptions)
        .join(
            prepare_lookup(
                informative_words.select("word", "known_subcat", vote_weight)
            ),
            "word",
        )
        .groupBy("article_desc", "known_subcat")
        .agg(*sum_columns(["vote"]))
        .groupBy("article_desc")
        .agg(deterministic_max_by("known_subcat", col("vote")).alias("winner"))
    )
    fallback = (
        train_df.groupBy("known_subcat")
        .count()
        .agg(deterministic_max_by("known_subcat", col("count")))
        .scalar()
    )
    return descriptions.join(top_subcats, "article_desc", "left").select(
        "article_desc", coalesce("winner", fallback).alias("predicted_subcat")
    )


def compute_holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of holdout articles whose predicted subcategory matches the known one."""
    is_correct = col("predicted_subcat").eqNullSafe(col("known_subcat")).cast("double")
    return predictions.filter("data_split = 'test'").agg(avg(is_correct)).first()[0]


def _explode_words(df: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("article_desc"), lit(r"([\p{L}\p{M}\p{N}]+)"))
    return df.withColumn("word", explode(array_distinct(words)))
