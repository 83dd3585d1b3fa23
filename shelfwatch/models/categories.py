"""Predict an item's category code from the words in its name.

Each word votes for its most frequent category, weighted by how specific it is to that category.
The model is a table with one row per word, trained by aggregation and applied with a join, so
neither the vocabulary nor the categories have to fit on one machine.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, max_by, struct

from shelfwatch.feed.items import current_items
from shelfwatch.functions.dates import date_literal
from shelfwatch.functions.text import words
from shelfwatch.operators.joins import lookup_join
from shelfwatch.storage.scratch import materialize

# Pseudocount added to each word's total occurrences to down-weight rare words.
_SMOOTHING = 2


def fit_word_weights(examples: DataFrame) -> DataFrame:
    """Fit each word's ``predicted_sin`` and ``weight`` from items with ``words`` and ``sin``."""
    word_counts = (
        examples.withColumn("word", explode("words")).groupBy("word", "sin").count()
    )
    purity = F.max("count") / (F.sum("count") + _SMOOTHING)
    return word_counts.groupBy("word").agg(
        max_by("sin", struct("count", "sin")).alias("predicted_sin"),
        # Integer sums are order-independent, so identical names get identical predictions.
        (purity * purity * 1_000_000).cast("long").alias("weight"),
    )


def predict_categories(feed: DataFrame, cutoff: date) -> DataFrame:
    """Train on current items received with a category code before ``cutoff``, and predict the rest.

    Names with no in-vocabulary words fall back to the most common category.
    """
    is_training = col("sin").isNotNull() & (col("received_at") < date_literal(cutoff))
    items = materialize(
        current_items(feed, "item_name", "sin", "received_at").select(
            "item_key",
            "sin",
            words("item_name").alias("words"),
            is_training.alias("is_example"),
        )
    )
    training_items = items.where("is_example")
    scoring_items = items.where("not is_example")
    most_common = (
        training_items.groupBy("sin").count().orderBy(desc("count"), "sin").first()
    )
    fallback = lit(most_common.sin if most_common else None).cast("string")

    scoring_words = scoring_items.select("item_key", explode("words").alias("word"))
    predictions = (
        lookup_join(scoring_words, fit_word_weights(training_items), ["word"])
        .groupBy("item_key", "predicted_sin")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("item_key")
        .agg(max_by("predicted_sin", struct("weight", "predicted_sin")).alias("winner"))
    )
    return scoring_items.join(predictions, "item_key", "left").select(
        "item_key", "sin", coalesce("winner", fallback).alias("predicted_sin")
    )
