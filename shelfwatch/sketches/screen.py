"""Split-block Bloom filter over catalog keys, for detecting new items without a catalog lookup.

The filter is stored as a table of blocks. Each key hashes to one block and sets one bit in each of
its words, so the filter is built by an aggregation, probed by a join, and need not fit on one node.
It uses just over two bytes per catalog row and has a false positive rate of about 0.1%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from shelfwatch.catalog.upkeep import get_keyed_catalog
from shelfwatch.feed.items import get_keyed_rows
from shelfwatch.storage.datasets import Dataset, Table

_KEYS_PER_BLOCK = 32
_BLOCKS_PER_FILE = 2_000
_WORDS = [f"word_{index}" for index in range(8)]

CATALOG_FILTER = Table(
    "catalog_filter",
    ", ".join(f"{name} long" for name in ("block_count", "block", *_WORDS)),
)


def _block(block_count: int) -> Column:
    return pmod(xxhash64(lit("block"), "item_key"), lit(block_count)).alias("block")


def _bloom_bit_masks() -> dict[str, Column]:
    """Return a one-bit mask per word, each from a separate 6-bit slice of the ``item_key`` hash."""
    return {
        word: expr(
            f"shiftleft(1L, int(shiftright(xxhash64(item_key), {6 * index}) & 63))"
        )
        for index, word in enumerate(_WORDS)
    }


def store_catalog_filter(catalog_df: DataFrame, filter_dir: str) -> None:
    block_count = catalog_df.count() // _KEYS_PER_BLOCK + 1
    blocks_df = (
        get_keyed_catalog(catalog_df)
        .groupBy(_block(block_count))
        .agg(*(bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()))
        .withColumn("block_count", lit(block_count).cast("long"))
        # Avoid small files, where the Parquet footer (a few KB) would be larger than the data.
        .coalesce(block_count // _BLOCKS_PER_FILE + 1)
    )
    Dataset(catalog_df.sparkSession, filter_dir).replace({CATALOG_FILTER: blocks_df})


def probe_catalog_filter(feed_df: DataFrame, filter_dir: str) -> DataFrame:
    """Return each distinct feed ``item_key`` with ``maybe_listed``; false means definitely new."""
    blocks_df = Dataset(feed_df.sparkSession, filter_dir).read(CATALOG_FILTER)
    first_row = blocks_df.select("block_count").first()
    block_id = _block(first_row.block_count if first_row else 1)
    maybe_listed = col("block_count").isNotNull()
    for word, mask in _bloom_bit_masks().items():
        maybe_listed &= col(word).bitwiseAND(mask) != 0
    items_df = (
        get_keyed_rows(feed_df)
        .select("item_key")
        .distinct()
        .select("item_key", block_id)
    )
    joined_df = items_df.join(blocks_df, "block", "left")
    return joined_df.select("item_key", maybe_listed.alias("maybe_listed"))
