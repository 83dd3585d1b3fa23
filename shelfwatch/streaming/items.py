"""Streaming updates to the item master and price history from the vendor feed.

Writes to both tables are idempotent, so replayed micro-batches need no special handling.
"""

from pyspark.sql import DataFrame

from shelfwatch.feed.master import ItemMaster
from shelfwatch.pricing.movements import PriceHistory
from shelfwatch.streaming.runner import run_available


def stream_to_item_master(feed_df: DataFrame, output_dir: str) -> DataFrame:
    item_master = ItemMaster(feed_df.sparkSession, output_dir)
    run_available(feed_df, output_dir, lambda batch_df, _: item_master.upsert(batch_df))
    return item_master.read()


def stream_to_price_history(feed_df: DataFrame, output_dir: str) -> DataFrame:
    price_history = PriceHistory(feed_df.sparkSession, output_dir)
    run_available(
        feed_df, output_dir, lambda batch_df, _: price_history.merge(batch_df)
    )
    return price_history.read()
