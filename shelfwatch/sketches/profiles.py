"""Estimate distinct counts, quantiles and heavy hitters.

Each estimate takes a single pass over the data and shuffles only sketches.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    rtrim,
    trunc,
)

from shelfwatch.errors import InputError
from shelfwatch.functions.dates import day_of
from shelfwatch.functions.keys import history_number, match_key, prefix_of
from shelfwatch.functions.text import folded
from shelfwatch.history.log import get_dated_actions
from shelfwatch.operators.skew import sketch_frequent_values
from shelfwatch.storage.datasets import Dataset, Table

ITEM_SKETCHES = Table(
    "item_sketches",
    "key_prefix string, month_start date, history_rows long, items binary",
)

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers take 16 KB and give a standard error of 0.8%.
_HLL_BITS = 14

# Maximum count error of ``sketch_frequent_values``, as a fraction of total rows.
_SKETCH_ERROR = 0.002


def store_item_sketches(history_df: DataFrame, sketch_dir: str) -> None:
    """Write the row count and a HyperLogLog sketch of item keys for each prefix and month."""
    month_start = trunc(day_of("process_date"), "month").alias("month_start")
    sketches_df = (
        get_dated_actions(history_df)
        .groupBy(prefix_of("item_key").alias("key_prefix"), month_start)
        .agg(
            count("*").alias("history_rows"),
            hll_sketch_agg("item_key", _HLL_BITS).alias("items"),
        )
    )
    Dataset(history_df.sparkSession, sketch_dir).replace({ITEM_SKETCHES: sketches_df})


def estimate_distinct_items(spark: SparkSession, sketch_dir: str) -> DataFrame:
    """Estimate distinct items per prefix and month from the stored sketches.

    Rows with a null ``month_start`` hold each prefix's all-time rollup.
    """
    grouping_sets = [["key_prefix", "month_start"], ["key_prefix"]]
    return (
        Dataset(spark, sketch_dir)
        .read(ITEM_SKETCHES)
        .groupingSets(grouping_sets, "key_prefix", "month_start")
        .agg(
            F.sum("history_rows").alias("history_rows"),
            hll_sketch_estimate(hll_union_agg("items")).alias("approx_items"),
        )
    )


def estimate_price_quantiles(feed_df: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate quantiles of positive prices per category and unit.

    The relative rank error is at most ``1 / accuracy``.
    """
    estimates = percentile_approx("sell_price", list(QUANTILES.values()), accuracy)
    return (
        feed_df.where(col("sell_price") > 0)
        .groupBy("sin", folded("uom").alias("unit"))
        .agg(
            count("*").alias("price_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    history_df: DataFrame, feed_df: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find history items, vendors and manufacturers with an estimated row share >= ``min_share``.

    The count error is at most 0.2% of ``total_rows``, so the default threshold reports every value
    with at least 1% of the rows and none with under 0.5%. Raises ``InputError`` if ``min_share`` is
    below the error bound, since the sketch could then miss values entirely.
    """
    if min_share < _SKETCH_ERROR:
        raise InputError(f"the sketch cannot find shares below {_SKETCH_ERROR}")
    dimensions = {
        "history_item": history_df.select(history_number()),
        "vendor": feed_df.select("vendor_name"),
        "mfr": feed_df.select("mfr_name"),
    }
    values_df = reduce(
        DataFrame.union,
        (df.select("*", lit(name)) for name, df in dimensions.items()),
    ).toDF("text", "dimension")
    sketches_df = sketch_frequent_values(
        values_df.where(rtrim("text") != ""), match_key("text"), ["dimension"]
    )
    return (
        sketches_df.withColumn(
            "total_rows", F.sum("row_count").over(Window.partitionBy("dimension"))
        )
        .select("dimension", "total_rows", inline("top"))
        .groupBy("dimension", col("item").alias("hot_value"), "total_rows")
        .agg(F.sum("count").alias("approx_rows"))
        .where(col("approx_rows") >= col("total_rows") * min_share)
    )
