"""Estimate an item's price from its description.

Product, material and pack size affect price multiplicatively, so the model is a linear regression
of log price on the terms in the description. The weights are stored in a table with one row per
term, which is trained and applied with joins.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    when,
)

from shelfwatch.feed.items import current_items
from shelfwatch.functions.dates import date_literal
from shelfwatch.functions.text import folded, words
from shelfwatch.models.ridge import fit_term_weights
from shelfwatch.operators.joins import lookup_join
from shelfwatch.storage.scratch import materialize_with_metrics

_ATTRIBUTES = ("mfr_name", "vendor_name", "uom", "sin")

# Regularization strength. Acts as a pseudocount of zero-effect examples, down-weighting rare terms.
_L2_PENALTY = 1.0


def _extract_terms() -> Column:
    """Return the name's words plus a ``column=value`` term per attribute (``column=`` if null)."""
    attribute_terms = (
        concat_ws("", lit(f"{name}="), folded(name)) for name in _ATTRIBUTES
    )
    return concat(words("item_name"), array(*attribute_terms))


def estimate_prices(feed: DataFrame, cutoff: date) -> DataFrame:
    """Train on current items received with a positive price before ``cutoff``; estimate the rest.

    Estimates are clipped to the training price range, and are null only without training data.
    """
    is_training = (col("sell_price") > 0) & (col("received_at") < date_literal(cutoff))
    items, label_stats = materialize_with_metrics(
        current_items(
            feed, "item_name", *_ATTRIBUTES, "sell_price", "received_at"
        ).select(
            "item_key",
            "sell_price",
            _extract_terms().alias("terms"),
            when(is_training, log("sell_price")).alias("label"),
        ),
        F.min("label").alias("lowest"),
        avg("label").alias("usual"),
        F.max("label").alias("highest"),
    )
    min_label, mean_label, max_label = (
        lit(value).cast("double") for value in label_stats
    )
    training_items = items.where("label is not null").select(
        col("item_key").alias("key"),
        "terms",
        (col("label") - mean_label).alias("target"),
    )
    scoring_terms = items.where("label is null").select(
        "item_key", "sell_price", explode("terms").alias("term")
    )
    log_price = mean_label + coalesce(F.sum("weight"), lit(0.0))
    return (
        lookup_join(
            scoring_terms,
            fit_term_weights(training_items, _L2_PENALTY),
            ["term"],
            "left",
        )
        .groupBy("item_key", "sell_price")
        .agg(
            exp(greatest(least(log_price, max_label), min_label)).alias(
                "estimated_price"
            )
        )
    )
