"""Price changes, spikes and history derived from the feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, row_number, struct

from shelfwatch.feed.items import (
    get_keyed_rows,
    newest,
    with_prefix,
    with_received_month,
)
from shelfwatch.operators.joins import dimension_join, lookup_join, prefilter_by_keys
from shelfwatch.operators.ordered import OrderedGroups, distinct_rows
from shelfwatch.routing.routes import enabled_routes
from shelfwatch.schemas import ARRIVAL, ARRIVAL_ORDER, LINEAGE, to_ddl
from shelfwatch.storage.datasets import Dataset, Table
from shelfwatch.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)


def top_price_moves(feed: DataFrame, stores: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each enabled store's top items by relative change from first to last positive price."""
    quote = struct(*ARRIVAL_ORDER, "sell_price")
    quotes_by_prefix = (
        with_prefix(get_keyed_rows(feed).where(col("sell_price") > 0))
        .groupBy("prefix", "item_key")
        .agg(F.min(quote).alias("first"), F.max(quote).alias("last"))
    )
    # Aggregate again because a store can subscribe to several variants of an item's prefix.
    price_changes = (
        dimension_join(quotes_by_prefix, enabled_routes(stores), ["prefix"])
        .groupBy("store_name", "item_key")
        .agg(
            F.min("first")["sell_price"].alias("old_price"),
            F.max("last")["sell_price"].alias("new_price"),
        )
        .where(col("old_price") != col("new_price"))
        .withColumn("change_rate", col("new_price") / col("old_price") - 1)
    )
    # Spark pushes the rank limit below the shuffle, so each task emits only its local top N.
    rank_window = Window.partitionBy("store_name").orderBy(
        F.abs("change_rate").desc(), "item_key"
    )
    return (
        price_changes.withColumn("move_rank", row_number().over(rank_window))
        .where(col("move_rank") <= top_n)
        .select(
            "store_name",
            "move_rank",
            "item_key",
            "old_price",
            "new_price",
            "change_rate",
        )
    )


def get_price_quotes(feed: DataFrame) -> DataFrame:
    """Return every non-null price received for each item, with its arrival order columns."""
    priced_df = get_keyed_rows(feed).where(col("sell_price").isNotNull())
    return priced_df.select("item_key", *ARRIVAL_ORDER, "sell_price")


def detect_price_spikes(
    feed: DataFrame, factor: float = 10.0, tolerance: float = 1.5
) -> DataFrame:
    """Find prices at least ``factor`` times above or below both the item's previous and next price.

    A spike that immediately reverts is most likely a misplaced decimal point or a wrong unit,
    whereas a sustained move is a real change. A price has reverted if the previous and next prices
    differ by at most a factor of ``tolerance``. Only positive prices are compared.
    """
    quotes = get_price_quotes(feed).where(col("sell_price") > 0)
    price = col("sell_price")
    adjacent_price_cols = ("price_before", "price_after")
    is_high = price >= factor * greatest(*adjacent_price_cols)
    is_low = factor * price <= least(*adjacent_price_cols)
    has_reverted = greatest(*adjacent_price_cols) <= tolerance * least(
        *adjacent_price_cols
    )
    return (
        OrderedGroups.of(quotes, ["item_key"], ARRIVAL_ORDER, distinct_rows)
        .previous("before", "sell_price")
        .following("after", "sell_price")
        .rows()
        .select(
            *LINEAGE, "item_key", "before.sell_price", "sell_price", "after.sell_price"
        )
        .toDF(*LINEAGE, "item_key", "price_before", "sell_price", "price_after")
        .dropna(subset=adjacent_price_cols)
        .where((is_high | is_low) & has_reverted)
    )


def build_price_versions(quotes: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods from ``get_price_quotes``; the current one has null ``valid_to``."""

    def deduplicate_quotes(df: DataFrame) -> DataFrame:
        return df.groupBy("item_key", "received_at").agg(
            newest("sell_price").alias("sell_price")
        )

    return (
        OrderedGroups.of(quotes, ["item_key"], ["received_at"], deduplicate_quotes)
        .previous("before", "sell_price")
        .where(~col("sell_price").eqNullSafe(col("before.sell_price")))
        .numbered("version_no")
        .following("after", "received_at")
        .rows()
        .select(
            "item_key",
            "version_no",
            "sell_price",
            col("received_at").alias("valid_from"),
            col("after.received_at").alias("valid_to"),
        )
    )


def _get_latest_periods(periods: DataFrame) -> DataFrame:
    """Return each item's periods from the latest batch that updated the item."""
    latest_versions = periods.groupBy("item_key").agg(F.max("version").alias("version"))
    return lookup_join(periods, latest_versions, ["item_key", "version"], "left_semi")


_QUOTES = Table(
    "quotes",
    f"item_key string, {to_ddl(ARRIVAL)}, sell_price double, received_month date",
    partition_by=("received_month",),
)
_PERIODS = Table(
    "periods",
    "item_key string, version_no long, sell_price double, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz",
    combine=_get_latest_periods,
)


class PriceHistory:
    """Persisted ``build_price_versions`` output that supports late-arriving and replayed batches.

    A late price can split a period, which then resumes at a previously redundant quote. Quotes are
    therefore stored too, partitioned by month, and periods are recomputed for each batch's items.
    Quotes from months before the batch are skipped, since the stored periods summarize them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._dataset = Dataset(spark, path)

    def merge(self, batch: DataFrame) -> None:
        with scratch_scope():
            quotes, metrics = materialize_with_metrics(
                with_received_month(get_price_quotes(batch)),
                count("*").alias("quotes"),
                F.min("received_month").cast("string").alias("since"),
            )
            combined_quotes = quotes
            if self._dataset.exists():
                existing_quotes = materialize(
                    self._earlier_quotes(quotes, metrics.quotes, metrics.since)
                )
                combined_quotes = quotes.unionByName(
                    existing_quotes, allowMissingColumns=True
                )
            self._dataset.add(
                {_QUOTES: quotes, _PERIODS: build_price_versions(combined_quotes)}
            )

    def _earlier_quotes(
        self, quotes: DataFrame, quote_count: int, start_month: str | None
    ) -> DataFrame:
        """Read the batch items' period starts before ``start_month`` and quotes from then on."""
        keys = ["item_key"]
        cutoff = lit(start_month).cast("date")
        versions = self._dataset.read_versions(
            _PERIODS, self._dataset.live_commits(_PERIODS)
        )
        period_starts = (
            _get_latest_periods(prefilter_by_keys(versions, quotes, keys, quote_count))
            .select("item_key", col("valid_from").alias("received_at"), "sell_price")
            .where(col("received_at") < cutoff)
        )
        recent_quotes = self._dataset.read(_QUOTES).where(
            col("received_month") >= cutoff
        )
        existing_quotes = recent_quotes.unionByName(
            period_starts, allowMissingColumns=True
        )
        return dimension_join(
            existing_quotes, quotes.select(keys).distinct(), keys, "left_semi"
        )

    def read(self) -> DataFrame:
        return self._dataset.read(_PERIODS)
