"""Trace the labelling rule one join at a time to show the source rows behind each label.

``classify`` computes the same labels faster from counts. Use these steps to debug why an item got
its label. Each takes an ``items`` DataFrame with ``item_number`` and ``item_key``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfwatch.functions.dates import has_catalog_date
from shelfwatch.functions.keys import is_delete, match_key
from shelfwatch.history.log import item_states, get_keyed_actions
from shelfwatch.labels.classify import derive_status
from shelfwatch.operators.joins import lookup_join
from shelfwatch.operators.rows import get_latest_with_ties, repeat_rows
from shelfwatch.storage.scratch import materialize


def lookup_history(items: DataFrame, history: DataFrame) -> DataFrame:
    """Left join each item to all of its history rows."""
    return _skew_safe_left_join(items, get_keyed_actions(history))


def get_latest_process_date(items: DataFrame, history: DataFrame) -> DataFrame:
    """Add each item's latest ``process_date``, or null if it has no dated history."""
    joined = items.join(item_states(history), "item_key", "left")
    return joined.select(*items.columns, col("last_process_date").alias("process_date"))


def lookup_latest_rows(items: DataFrame, history: DataFrame) -> DataFrame:
    """Left join each item to all history rows on its latest date."""
    return _skew_safe_left_join(items, materialize(_get_latest_rows(history)))


def lookup_catalog(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join each item to all of its catalog rows, adding ``catalog_date``."""
    catalog_dates = catalog.select(
        match_key("part_no").alias("item_key"), "catalog_date"
    )
    return _skew_safe_left_join(items, catalog_dates)


def build_label_evidence(
    items: DataFrame, history: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each item's labels with the history row and catalog date they were derived from."""
    # Collapse duplicate history rows into counts to avoid a many-to-many catalog join.
    tie_counts = (
        _get_latest_rows(history).groupBy("item_key", "process_date", "action").count()
    )
    joined = items.join(tie_counts, "item_key", "left").fillna(1, ["count"])
    latest = materialize(
        joined.select(*items.columns, "process_date", "action", "count")
    )
    max_ties = latest.agg(F.max("count")).first()[0] or 1
    status = derive_status(is_delete(), has_catalog_date("catalog_date"))
    labelled = lookup_catalog(latest, catalog).withColumn("status", status)
    return repeat_rows(labelled, "count", max_ties)


def _get_latest_rows(history: DataFrame) -> DataFrame:
    return get_latest_with_ties(
        get_keyed_actions(history), ["item_key"], "process_date"
    )


def _skew_safe_left_join(items: DataFrame, right: DataFrame) -> DataFrame:
    """Left join to a possibly skewed right side, as the union of an inner join and an anti join."""
    matched = lookup_join(right, items, ["item_key"])
    unmatched = items.join(right.select("item_key").distinct(), "item_key", "left_anti")
    combined = matched.unionByName(unmatched, allowMissingColumns=True)
    return combined.select(*items.columns, *right.drop("item_key").columns)
