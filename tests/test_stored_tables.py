"""Tests for jobs that incrementally update a table or write side outputs."""

import random
from datetime import date, datetime

import pytest

from shelfwatch.catalog import upkeep
from shelfwatch.feed import quality
from shelfwatch.feed.master import ItemMaster
from shelfwatch.pricing.movements import (
    PriceHistory,
    get_price_quotes,
    build_price_versions,
)
from shelfwatch.schemas import VENDOR_FEED
from shelfwatch.sources.tables import Tables
from shelfwatch.storage.datasets import Dataset
from tests import awkward
from tests.builders import feed_row, january
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr("shelfwatch.storage.datasets.MAX_LIVE_VERSIONS", 3)


def make_overlapping_batches(spark):
    rows = awkward.tables()["feed"]
    random.Random(0).shuffle(rows)
    batches = [rows[:80], rows[60:130], rows[:80], [], rows[120:]]
    return [spark.createDataFrame(batch, VENDOR_FEED) for batch in batches]


def make_feed_with_prices(spark, prices_by_day):
    rows = [
        feed_row("V0001", day, "a", january(day), sell_price=price)
        for day, price in prices_by_day.items()
    ]
    return spark.createDataFrame(rows, VENDOR_FEED)


def test_upsert_does_not_overwrite_newer_record(spark, tmp_path):
    item_master = ItemMaster(spark, str(tmp_path))
    for batch in ({20: None}, {5: 1.0, 6: 2.0}, {6: 2.0}):
        item_master.upsert(make_feed_with_prices(spark, batch))
    expected = ("v0001", "V0001", None, None, None, None, january(5), january(20), 3)
    assert_same_rows(item_master.read(), [expected])


def test_incremental_item_master_matches_full_load(spark, awkward_dir, tmp_path):
    full_master, incremental_master = (
        ItemMaster(spark, str(tmp_path / name)) for name in "ab"
    )
    full_master.upsert(Tables(spark, awkward_dir).feed)
    for batch_df in make_overlapping_batches(spark):
        incremental_master.upsert(batch_df)
    assert_same_rows(incremental_master.read(), collect_rows(full_master.read()))


def test_compaction_does_not_rewrite_ledger_rows(spark, tmp_path):
    item_master = ItemMaster(spark, f"{tmp_path}/a")
    price_history = PriceHistory(spark, f"{tmp_path}/b")
    # April's price is first stored in the period starting in January, which the late March price splits.
    for month, price in {1: 5.0, 4: 5.0, 2: 5.0, 3: 6.0}.items():
        row = feed_row("V0001", month, "a", datetime(2024, month, 9), sell_price=price)
        item_master.upsert(spark.createDataFrame([row], VENDOR_FEED))
        price_history.merge(spark.createDataFrame([row], VENDOR_FEED))
    assert len(list(tmp_path.glob("*/_commits/0*compact*"))) == 2
    for ledger_path in ("a/merged_rows", "b/quotes"):
        assert spark.read.parquet(f"{tmp_path}/{ledger_path}").count() == 4
    periods_df = price_history.read().selectExpr(
        "version_no", "sell_price", "month(valid_from)"
    )
    assert_same_rows(periods_df, [(1, 5.0, 1), (2, 6.0, 3), (3, 5.0, 4)])


def test_late_arriving_price_splits_existing_version(spark, tmp_path):
    price_history = PriceHistory(spark, str(tmp_path))
    price_history.merge(make_feed_with_prices(spark, {1: 5.0, 20: 5.0}))
    price_history.merge(make_feed_with_prices(spark, {10: 6.0, 11: None}))
    expected = [
        ("v0001", 1, 5.0, january(1), january(10)),
        ("v0001", 2, 6.0, january(10), january(20)),
        ("v0001", 3, 5.0, january(20), None),
    ]
    assert_same_rows(price_history.read(), expected)


def test_late_arriving_correction_merges_existing_versions(spark, tmp_path):
    price_history = PriceHistory(spark, str(tmp_path))
    price_history.merge(make_feed_with_prices(spark, {1: 5.0, 10: 6.0, 20: 5.0}))
    correction = feed_row("v0001 ", 2, "b", january(10), sell_price=5.0)
    price_history.merge(spark.createDataFrame([correction], VENDOR_FEED))
    assert_same_rows(price_history.read(), [("v0001", 1, 5.0, january(1), None)])


def test_incremental_price_history_matches_full_load(
    spark, awkward_dir, tmp_path, any_scale
):
    price_history = PriceHistory(spark, str(tmp_path))
    for batch_df in make_overlapping_batches(spark):
        price_history.merge(batch_df)
    full_load_df = build_price_versions(
        get_price_quotes(Tables(spark, awkward_dir).feed)
    )
    assert_same_rows(price_history.read(), collect_rows(full_load_df))


def test_catalog_merge_is_idempotent(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    stored_catalog = upkeep.StoredCatalog(spark, str(tmp_path))
    results = []
    for _ in range(2):
        stored_catalog.create_if_absent(tables.catalog)
        stored_catalog.merge(tables.feed, tables.history, date(2024, 1, 29))
        results.append(collect_rows(stored_catalog.read()))
    assert_same_rows(*results)


def test_invalid_catalog_rows_are_written_to_repairs_table(
    spark, make_tables, tmp_path
):
    invalid_rows = [
        (None, "2024-01-01", "no_key"),
        (" ", "?", "no_key"),
        ("A", "?", "unreadable_date"),
    ]
    catalog_df = make_tables(
        catalog=[("A", ""), ("A", " 01-02-2024 "), *invalid_rows]
    ).catalog
    cleaned_df = upkeep.clean_catalog(catalog_df, str(tmp_path))
    assert_same_rows(cleaned_df, [("a", 3, 1, 1, date(2024, 1, 2))])
    assert_same_rows(Dataset(spark, str(tmp_path)).read(upkeep.REPAIRS), invalid_rows)


def test_every_distinct_row_is_either_clean_or_quarantined(
    spark, awkward_dir, tmp_path
):
    feed_df = Tables(spark, awkward_dir).feed
    dataset = Dataset(spark, str(tmp_path))
    quality.quarantine_rows(feed_df, str(tmp_path))
    clean_df = dataset.read(quality.CLEAN)
    quarantine_df = dataset.read(quality.QUARANTINE)
    assert_same_rows(
        clean_df.union(quarantine_df.drop("rules")), collect_rows(feed_df.distinct())
    )
    assert not clean_df.isEmpty() and all(row.rules for row in quarantine_df.collect())
