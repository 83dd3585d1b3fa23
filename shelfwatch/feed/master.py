"""Item master table: the latest vendor record per item, updated incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from shelfwatch.feed.items import get_keyed_rows, newest, with_received_month
from shelfwatch.operators.joins import get_new_rows
from shelfwatch.schemas import ARRIVAL, ARRIVAL_ORDER, LINEAGE, to_ddl
from shelfwatch.storage.datasets import Dataset, Table
from shelfwatch.storage.scratch import cached

_RECORD_COLUMNS = ("item_number", "vendor_name", "item_name", "uom", "sell_price")


def _merge_item_records(records: DataFrame) -> DataFrame:
    """Merge row-level or pre-aggregated records into one per item, regardless of input order."""
    items = records.groupBy("item_key").agg(
        newest(struct(*_RECORD_COLUMNS, *ARRIVAL_ORDER)).alias("newest"),
        F.min("first_received_at").alias("first_received_at"),
        F.sum("submissions").alias("submissions"),
    )
    return items.select("item_key", "newest.*", "first_received_at", "submissions")


_ITEMS = Table(
    "items",
    "item_key string, item_number string, vendor_name string, item_name string, uom string, "
    f"sell_price double, {to_ddl(ARRIVAL)}, first_received_at timestamp_ntz, submissions long",
    combine=_merge_item_records,
)
_MERGED_ROWS = Table(
    "merged_rows",
    f"{to_ddl(ARRIVAL)}, received_month date",
    partition_by=("received_month",),
)


class ItemMaster:
    """A persisted item table that tolerates out-of-order, overlapping and replayed feed batches.

    The ids of merged rows are committed atomically with the items, so each row is counted exactly
    once and an interrupted batch leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._dataset = Dataset(spark, path)

    def upsert(self, batch: DataFrame) -> None:
        keyed_df = with_received_month(
            get_keyed_rows(batch).select("item_key", *_RECORD_COLUMNS, *ARRIVAL_ORDER)
        )
        merged_df = self._dataset.read(_MERGED_ROWS)
        time_cols = ["received_month", "received_at"]
        with cached(get_new_rows(keyed_df, merged_df, LINEAGE, time_cols)) as new_df:
            if new_df.count() == 0:
                return
            records = new_df.withColumns(
                {"first_received_at": col("received_at"), "submissions": lit(1)}
            )
            self._dataset.add(
                {_ITEMS: _merge_item_records(records), _MERGED_ROWS: new_df}
            )

    def read(self) -> DataFrame:
        """Return each item's latest record, first and last received times, and submission count."""
        last_received_at = col("received_at").alias("last_received_at")
        return self._dataset.read(_ITEMS).select(
            "item_key",
            *_RECORD_COLUMNS,
            "first_received_at",
            last_received_at,
            "submissions",
        )
