"""Test the pricing queries against hand-calculated results."""

import pytest

from shelfwatch.pricing import queries
from tests.builders import make_feed_rows, feed_row, january, store, write_tables
from tests.compare import assert_same_rows


def make_offer_row(item_suffix, vendor, price, **overrides):
    defaults = {"mfr_name": "Acme", "part_number": "P1", "uom": "EA"}
    return feed_row(
        f"V000{item_suffix}",
        vendor_name=vendor,
        sell_price=price,
        **defaults | overrides,
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    feed = make_feed_rows(
        make_offer_row(1, "North", 20.0),
        make_offer_row(
            1, "North", 10.0, contract_number="C", sched_price=8.0, cost_price=11.0
        ),
        make_offer_row(2, "south", 5.0),
        make_offer_row(
            2, " South", 10.0, mfr_name=" ACME", contract_number="C", sched_price=10.0
        ),
        make_offer_row(3, "South", 20.0),
        make_offer_row(3, "South", 30.0, contract_number="C", cost_price=21.0),
        make_offer_row(4, "South", 40.0),
        make_offer_row(5, "West", 0.0, contract_number="C"),
        make_offer_row(6, "West", 1.0, part_number=" "),
        make_offer_row(7, "East", 1.0, part_number=""),
    )
    history = [("V000", "4", january(1), action) for action in "AD"]
    history += [("V000", "6", january(1), "D"), ("V000", "1", None, "D")]
    stores = [store("Depot", "V000", "V000"), store("Off", "V000", enabled=None)]
    tables = {"feed": feed, "history": history, "stores": stores}
    data_dir = write_tables(tmp_path_factory.mktemp("prices"), **tables)
    return lambda query, *args: query(spark, data_dir, *args)


def test_top_price_moves_break_ties_by_item_key(run):
    expected = [
        ("Depot", 1, "v0002", 5.0, 10.0, 1.0),
        ("Depot", 2, "v0001", 20.0, 10.0, -0.5),
    ]
    assert_same_rows(run(queries.top_price_moves, 2), expected)


def test_only_current_complete_offers_are_compared(run):
    expected = ("acme", "p1", "ea", 4, 2, 10.0, 20.0, 40.0, "v0001")
    assert_same_rows(run(queries.cross_vendor_prices), [expected])


def test_missing_or_equal_price_is_not_a_contract_violation(run):
    expected = [
        ("C", None, 3, 1, 2.0, 1, (-1 + 9) / 40),
        (None, None, 3, 0, 0.0, 0, None),
    ]
    assert_same_rows(run(queries.contract_price_compliance), expected)


def test_blank_part_number_matches_no_substitute(run):
    expected = [("v0004", 3, "v0001", 10.0), ("v0006", 0, None, None)]
    assert_same_rows(run(queries.deleted_item_substitutes), expected)


def test_price_spike_requires_large_change_and_immediate_reversion(spark, make_tables):
    prices_by_item = {
        "up and back": [2.0, 30.0, None, 3.0],
        "down and back": [50.0, 0.0, 5.0, 50.0],
        "jumped but did not come back": [17.09, 1054.81, 1.91],
        "stayed": [2.0, 200.0, 200.0],
        "too small": [2.0, 19.0, 2.0],
        "not followed yet": [2.0, 200.0],
    }
    rows = (
        feed_row(name, sell_price=price)
        for name, prices in prices_by_item.items()
        for price in prices
    )
    result = queries.price_spikes(
        spark, make_tables(feed=make_feed_rows(*rows)).data_dir
    )
    expected = [("up and back", 2.0, 30.0, 3.0), ("down and back", 50.0, 5.0, 50.0)]
    assert_same_rows(result.drop("source_file", "source_row"), expected)
