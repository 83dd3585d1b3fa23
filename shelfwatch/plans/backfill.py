"""Backfill the report table for past business days, each from its own window of feed rows."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from itertools import batched, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_distinct

from shelfwatch.functions.dates import (
    business_days,
    date_literal,
    day_of,
    next_business_day,
    status_date_of,
)
from shelfwatch.labels.classify import Labeller
from shelfwatch.labels.report import build_report
from shelfwatch.schemas import REPORT, to_ddl
from shelfwatch.settings import TRACKED_PREFIXES
from shelfwatch.sources.tables import Tables
from shelfwatch.storage.datasets import Commit, Dataset, Table

DATED_REPORT = Table(
    "report", f"run_date date, {to_ddl(REPORT)}", partition_by=("run_date",)
)

DAYS_PER_SCAN = 32


def backfill_reports(
    tables: Tables,
    first: date,
    last: date,
    table_dir: str,
    backfill_id: str | None = None,
    days_per_scan: int = DAYS_PER_SCAN,
    prefixes: Sequence[str] = TRACKED_PREFIXES,
) -> list[date]:
    """Build or overwrite run dates ``first`` through ``last``, and return the dates written.

    Each run date covers feed rows received from its status date until the start of the run date,
    so Monday includes the weekend. Other partitions are left unchanged.

    Each feed scan writes ``days_per_scan`` dates, which are then committed individually.
    Rerunning an interrupted backfill builds only the missing dates. Rerunning a completed one
    rebuilds the whole range, unless the same ``backfill_id`` is passed again.
    """
    dataset = Dataset(tables.spark, table_dir)
    run_dates = business_days(first, last)
    committed_dates = defaultdict(set)
    for commit in dataset.commits():
        committed_dates[commit.batch.partition(" ")[2]].add(_run_date(commit))
    attempt_ids = (f"{first}-{last}-{attempt}" for attempt in count(1))
    if run_dates and not backfill_id:
        backfill_id = next(
            name
            for name in attempt_ids
            if not committed_dates[name].issuperset(run_dates)
        )
    pending_dates = [
        day for day in run_dates if day not in committed_dates[backfill_id]
    ]
    if not pending_dates:
        return pending_dates

    feed = _filter_feed_for_run_dates(tables.feed, pending_dates[0], pending_dates[-1])
    labeller = Labeller.of(tables, prefixes, feed)
    for batch_dates in batched(pending_dates, days_per_scan):
        batch_df = _filter_feed_for_run_dates(feed, batch_dates[0], batch_dates[-1])
        batch_df = batch_df.withColumn(
            "run_date", next_business_day(day_of("received_at"))
        )
        report = build_report(batch_df, labeller, col("run_date"), keep=["run_date"])
        dataset.add(
            {DATED_REPORT: report}, *(f"{day} {backfill_id}" for day in batch_dates)
        )
    return pending_dates


def read_dated_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the report table, using the latest committed version of each run date."""
    dataset = Dataset(spark, table_dir)
    latest_commits = {_run_date(commit): commit for commit in dataset.commits()}
    # Both are partition columns, so partition pruning skips the superseded versions.
    partition_key = concat_ws(" ", "version", col("run_date").cast("string"))
    return (
        dataset.read_versions(DATED_REPORT, list(latest_commits.values()))
        .where(
            partition_key.isin(
                [f"{commit.version} {day}" for day, commit in latest_commits.items()]
            )
        )
        .select(DATED_REPORT.columns)
    )


def summarize_dated_report(report: DataFrame) -> DataFrame:
    """Count rows and distinct item numbers per run date, prefix and status."""
    return report.groupBy("run_date", "prefix", "status", "status_date").agg(
        F.count("*").alias("row_count"),
        count_distinct("item_number").alias("item_count"),
    )


def _filter_feed_for_run_dates(feed: DataFrame, first: date, last: date) -> DataFrame:
    received_at = col("received_at")
    return feed.where(
        (received_at >= status_date_of(first)) & (received_at < date_literal(last))
    )


def _run_date(commit: Commit) -> date:
    return date.fromisoformat(commit.batch.partition(" ")[0])
