"""Data quality checks, vendor scorecards and submission gap detection for the feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    length,
    lit,
    nullif,
    size,
    struct,
    trim,
    trunc,
    when,
)

from shelfwatch.feed.items import with_item_key
from shelfwatch.functions.dates import business_days_between, date_literal, day_of
from shelfwatch.functions.keys import match_key
from shelfwatch.functions.text import folded, is_blank
from shelfwatch.operators.ordered import OrderedGroups, distinct_rows
from shelfwatch.schemas import ARRIVAL_ORDER, LINEAGE, VENDOR_FEED, to_ddl
from shelfwatch.settings import PREFIX_LENGTH
from shelfwatch.storage.datasets import Dataset, Table
from shelfwatch.storage.scratch import cached

CLEAN = Table("clean", to_ddl(VENDOR_FEED))
QUARANTINE = Table("quarantine", f"{CLEAN.schema}, rules array<string>")


def _build_validation_rules() -> dict[str, Column]:
    """Map rule names to violation conditions. ``above`` is the item's previous row in the file."""
    item_number = col("item_number")
    is_malformed = (length(item_number) <= PREFIX_LENGTH) | (
        trim(item_number) != item_number
    )
    return {
        "no_item_number": is_blank(item_number),
        "odd_item_number": ~is_blank(item_number) & is_malformed,
        "no_name": is_blank("item_name"),
        "bad_price": col("sell_price").isNull() | (col("sell_price") <= 0),
        "repeated_item": ~is_blank(item_number) & col("above").isNotNull(),
    }


def with_rule_violations(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed and add a ``rules`` array listing the rules each row violates."""
    file_item_groups = OrderedGroups.of(
        with_item_key(feed), ["source_file", "item_key"], ["source_row"], distinct_rows
    )
    lagged_df = file_item_groups.previous("above", "source_row").rows()
    violations = array(
        *(
            when(is_violated, name)
            for name, is_violated in _build_validation_rules().items()
        )
    )
    return lagged_df.select(*feed.columns, array_compact(violations).alias("rules"))


def quarantine_rows(feed: DataFrame, output_dir: str) -> DataFrame:
    """Write each distinct row to ``clean`` or ``quarantine`` and return the rule violations."""
    dataset = Dataset(feed.sparkSession, output_dir)
    is_valid = size("rules") == 0
    with cached(with_rule_violations(feed)) as df:
        dataset.replace({CLEAN: df.where(is_valid), QUARANTINE: df.where(~is_valid)})
    rule = explode("rules").alias("rule")
    return dataset.read(QUARANTINE).select(*LINEAGE, rule, "item_number")


def vendor_scorecard(feed: DataFrame) -> DataFrame:
    """Compute volume and duplicate, incomplete and unchanged row counts per vendor and month.

    ``reloaded_rows`` counts duplicates beyond the first copy; all other counts use distinct rows.
    A row is unchanged if its name, unit and price match the vendor's previous row for the item.
    """
    compare_cols = ("item_name", "uom", "sell_price")
    normalized_df = feed.select(
        folded("vendor_name").alias("vendor"),
        nullif(match_key("item_number"), lit("")).alias("item_key"),
        *ARRIVAL_ORDER,
        *compare_cols,
    )

    def deduplicate_with_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(count("*").alias("copies"))

    lagged_df = (
        OrderedGroups.of(
            normalized_df,
            ["vendor", "item_key"],
            ARRIVAL_ORDER,
            deduplicate_with_counts,
        )
        .previous("before", *compare_cols)
        .rows()
    )
    has_key = col("item_key").isNotNull()
    is_incomplete = ~has_key | col("item_name").isNull() | col("sell_price").isNull()
    is_unchanged = has_key & (col("before") == struct(*compare_cols))
    return lagged_df.groupBy(
        "vendor", trunc(day_of("received_at"), "month").alias("month_start")
    ).agg(
        count("*").alias("row_count"),
        F.sum(col("copies") - 1).alias("reloaded_rows"),
        count_distinct("source_file").alias("file_count"),
        count_distinct("item_key").alias("item_count"),
        count_if(is_incomplete).alias("incomplete_rows"),
        count_if(is_unchanged).alias("unchanged_rows"),
    )


def vendor_silent_gaps(
    feed: DataFrame, end_date: date, min_weekdays: int = 5
) -> DataFrame:
    """Find vendor submission gaps of at least ``min_weekdays`` business days.

    Ongoing gaps are measured up to ``end_date`` (exclusive).
    """
    submission_dates_df = (
        feed.select(
            folded("vendor_name").alias("vendor"),
            day_of("received_at").alias("last_sent"),
        )
        .where(col("vendor") != "")
        .distinct()
    )
    # Each window partition has at most one row per day, so high-volume vendors do not cause skew.
    next_sent = lead("last_sent").over(
        Window.partitionBy("vendor").orderBy("last_sent")
    )
    gap_end = coalesce("next_sent", date_literal(end_date))
    return (
        submission_dates_df.withColumn("next_sent", next_sent)
        .withColumn("silent_weekdays", business_days_between(col("last_sent"), gap_end))
        .where(col("silent_weekdays") >= min_weekdays)
    )
