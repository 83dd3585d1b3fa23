"""Catalog reconciliation, cleanup and feed merges."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trim, when

from shelfwatch.feed.items import get_tracked_rows
from shelfwatch.functions.dates import parse_date_text, status_date_of
from shelfwatch.functions.keys import key_has_prefix, match_key
from shelfwatch.functions.text import is_blank
from shelfwatch.history.log import item_states
from shelfwatch.operators.joins import lookup_join
from shelfwatch.schemas import ITEM_CATALOG, to_ddl
from shelfwatch.settings import TRACKED_PREFIXES
from shelfwatch.storage.datasets import Dataset, Table
from shelfwatch.storage.scratch import materialize

CATALOG = Table("catalog", to_ddl(ITEM_CATALOG))
CLEANED = Table(
    "cleaned",
    "item_key string, catalog_rows long, blank_dates long, unreadable_dates long, latest_date date",
)
REPAIRS = Table("repairs", "part_no string, catalog_date string, reason string")


def _with_item_key(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("item_key", match_key("part_no"))


def get_keyed_catalog(catalog: DataFrame) -> DataFrame:
    """Return catalog rows with a non-blank part number, adding ``item_key``."""
    return _with_item_key(catalog.where(~is_blank("part_no")))


def count_catalog_rows_per_item(catalog: DataFrame) -> DataFrame:
    """Return the row count per ``item_key`` as ``catalog_rows``."""
    return (
        get_keyed_catalog(catalog)
        .groupBy("item_key")
        .agg(count("*").alias("catalog_rows"))
    )


def reconcile_with_history(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return mismatches between the catalog and the latest history, classified by ``finding``."""
    items = item_states(history).join(
        count_catalog_rows_per_item(catalog), "item_key", "full"
    )
    is_deleted = col("deleted")
    in_catalog = col("catalog_rows") > 0
    finding = (
        when(is_deleted.isNull(), "listed_without_history")
        .when(is_deleted & in_catalog, "deleted_but_listed")
        .when(~is_deleted & ~in_catalog, "live_but_unlisted")
    )
    return (
        items.fillna(0, ["catalog_rows"])
        .select(
            "item_key", finding.alias("finding"), "last_process_date", "catalog_rows"
        )
        .where(col("finding").isNotNull())
    )


def clean_catalog(catalog: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the ``cleaned`` table: one row per item with its latest valid date.

    Rows with a missing key or an unparseable date are written to the ``repairs`` table.
    """
    is_key_blank = is_blank("part_no")
    is_date_blank = is_blank("catalog_date")
    parsed_df = catalog.withColumn("day", parse_date_text(trim("catalog_date")))
    is_date_invalid = ~is_date_blank & col("day").isNull()
    cleaned_df = (
        get_keyed_catalog(parsed_df)
        .groupBy("item_key")
        .agg(
            count("*").alias("catalog_rows"),
            count_if(is_date_blank).alias("blank_dates"),
            count_if(is_date_invalid).alias("unreadable_dates"),
            F.max("day").alias("latest_date"),
        )
    )
    reason = when(is_key_blank, "no_key").otherwise("unreadable_date")
    repairs_df = parsed_df.where(is_key_blank | is_date_invalid).withColumn(
        "reason", reason
    )

    dataset = Dataset(catalog.sparkSession, output_dir)
    dataset.replace({CLEANED: cleaned_df, REPAIRS: repairs_df})
    return dataset.read(CLEANED)


def apply_feed(
    catalog: DataFrame,
    feed: DataFrame,
    history: DataFrame,
    run_date: date,
    prefixes: Sequence[str] = TRACKED_PREFIXES,
) -> DataFrame:
    """Return the catalog with the feed merged in. The merge is idempotent.

    For each tracked item in the feed, drop all its catalog rows if the history marks it deleted.
    Otherwise upsert it: update existing rows with the status date, or insert a row using the
    lexicographically smallest variant of its item number. All other rows are unchanged.
    """
    states_df = item_states(history).where(key_has_prefix("item_key", prefixes))
    feed_items_df = materialize(
        get_tracked_rows(feed, prefixes)
        .groupBy("item_key")
        .agg(F.min("item_number").alias("item_number"))
        .join(states_df.select("item_key", "deleted"), "item_key", "left")
        .fillna(False, ["deleted"])
    )
    is_deleted = col("deleted")
    status_date = status_date_of(run_date).cast("string")
    not_in_feed = is_deleted.isNull()
    retained_df = (
        lookup_join(_with_item_key(catalog), feed_items_df, ["item_key"], "left")
        .where(not_in_feed | ~is_deleted)
        .select(
            "part_no", when(not_in_feed, col("catalog_date")).otherwise(status_date)
        )
    )
    inserts_df = feed_items_df.where(~is_deleted).join(
        count_catalog_rows_per_item(catalog), "item_key", "left_anti"
    )
    return retained_df.union(inserts_df.select("item_number", status_date)).toDF(
        *ITEM_CATALOG.names
    )


class StoredCatalog:
    """A persisted copy of the catalog that supports atomic feed merges."""

    def __init__(self, spark: SparkSession, path: str):
        self._dataset = Dataset(spark, path)

    def create_if_absent(self, catalog: DataFrame) -> None:
        if not self._dataset.exists():
            self._dataset.replace({CATALOG: catalog})

    def merge(
        self,
        feed: DataFrame,
        history: DataFrame,
        run_date: date,
        prefixes: Sequence[str] = TRACKED_PREFIXES,
    ) -> None:
        self._dataset.replace(
            {CATALOG: apply_feed(self.read(), feed, history, run_date, prefixes)}
        )

    def read(self) -> DataFrame:
        return self._dataset.read(CATALOG)
