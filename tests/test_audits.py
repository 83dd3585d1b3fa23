"""Test the feed, label, routing and mailbox audits against hand-computed results."""

from datetime import date
from hashlib import sha256

import pytest

from shelfwatch.cli import discover_queries
from tests.builders import feed_row, january, make_mailbox, store, write_tables
from tests.compare import assert_same_rows

FRIDAY = date(2024, 1, 26)
TABLES = {
    "feed": [
        feed_row(
            "V0001",
            2,
            "a",
            january(1),
            vendor_name="Acme",
            item_name="Bolt",
            sell_price=1.0,
        ),
        feed_row(
            "V0001",
            2,
            "a",
            january(1),
            vendor_name="Acme",
            item_name="Bolt",
            sell_price=1.0,
        ),
        feed_row(
            "V0001",
            2,
            "b",
            january(8),
            vendor_name="Acme",
            item_name="Bolt",
            sell_price=1.0,
        ),
        feed_row("v0001", 2, "c", january(16), vendor_name=" ACME", item_name="Bolt "),
        feed_row("V0012", 2, "d", january(26)),
        feed_row("V0093", 3, "d", january(26)),
        feed_row(None, 4, "d", january(26)),
    ],
    "history": [
        ("V000", "1", january(2), "A"),
        ("V000", "1 ", january(2), "d"),
        ("V001", "2", january(3), "C"),
        ("V009", "3", None, "D"),
    ],
    "catalog": [("V0001", "2023-01-01"), ("V0001", " "), ("V0093", None)],
    "stores": [
        store("Depot", "V000", "V009", "V009", mail_to="A@example.com, a@example.com,"),
        store("Yard", "V009", mail_to=None, mail_cc="a@example.com"),
        store("Quiet", None, mail_to="b@example.com"),
        store("Off", "V001", enabled=None),
    ],
    **make_mailbox(
        (
            "m1",
            january(26, 8),
            "item updates",
            {"a": b"same", "b": "", "c": "*made invalid*"},
        ),
        ("m2", january(26, 9), "Re: Item Updates", {"d": b"same"}),
        ("m3", january(27), "Item  Updates", {}),
    ),
}
DUPLICATE_SIZE_AND_HASH = 4, sha256(b"same").hexdigest()

EXPECTED = {
    # A re-ingested row is counted once, and an item with a null key is incomplete.
    "vendor_scorecard": [
        ("acme", date(2024, 1, 1), 3, 1, 3, 1, 1, 1),
        (None, date(2024, 1, 1), 3, 0, 1, 2, 3, 0),
    ],
    # Five business days without a submission count as a gap; four do not.
    "vendor_silent_gaps": [
        ("acme", date(2024, 1, 8), date(2024, 1, 16), 5),
        ("acme", date(2024, 1, 16), None, 9),
    ],
    "item_field_changes": [
        ("c", 2, "item_name", "v0001", "Bolt", "Bolt ", None, None),
        ("c", 2, "sell_price", "v0001", None, None, 1.0, None),
    ],
    "label_fanout_audit": [("V0001", 3, 2, 2, 12, "Add,Change,Delete", True)],
    "key_spelling_variants": [
        ("V0001", "v0001", 3, 1, 2),
        ("V0001 ", "v0001", 0, 1, 0),
        ("v0001", "v0001", 1, 0, 0),
    ],
    # The first item's latest row is excluded because its lowercase prefix is not tracked.
    "resolved_change_report": [
        ("v0001", FRIDAY, "Delete", "V0001", "Acme", "Bolt", None, 1.0),
        ("v0012", FRIDAY, "Add", "V0012", None, None, None, None),
    ],
    "catalog_history_reconciliation": [
        ("v0001", "deleted_but_listed", january(2), 2),
        ("v0012", "live_but_unlisted", january(3), 0),
        ("v0093", "listed_without_history", None, 1),
    ],
    "store_status_rollup": [
        ("vendor", "Depot", "Acme", 3, 3, 6, 0, 1),
        ("vendor", "Depot", None, 0, 0, 0, 2, 1),
        ("vendor", "Yard", None, 0, 0, 0, 1, 1),
        ("store", "Depot", None, 3, 3, 6, 2, 2),
        ("store", "Yard", None, 0, 0, 0, 1, 1),
        ("all", None, None, 3, 3, 6, 3, 2),
    ],
    "route_coverage": [
        ("Depot", 0, "V000", 3, january(8), True),
        ("Depot", 1, "V009", 1, january(26), True),
        ("Depot", 2, "V009", 1, january(26), True),
        ("Yard", 0, "V009", 1, january(26), True),
        ("Quiet", 0, None, 0, None, False),
    ],
    "prefix_coverage": [
        ("V000", 3, 1, True, 1, "delivered"),
        ("V001", 1, 1, True, 0, "unrouted"),
        ("V009", 1, 1, False, 2, "unlabelled"),
        ("v000", 1, 1, False, 0, "dropped"),
        (None, 1, 0, False, 0, "dropped"),
    ],
    "recipient_digest": [
        ("a@example.com", 3, 2, 1, 2, 4),
        ("b@example.com", 1, 1, 1, 0, 0),
    ],
    "attachment_audit": [
        ("m1", 1, "a", "ok", *DUPLICATE_SIZE_AND_HASH, 1),
        ("m1", 2, "b", "empty", None, None, None),
        ("m1", 3, "c", "invalid", None, None, None),
        ("m2", 1, "d", "ok", *DUPLICATE_SIZE_AND_HASH, 2),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("audits"), **TABLES)
    return lambda name: discover_queries()[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_audit_returns_expected_rows(run, name):
    assert_same_rows(run(name), EXPECTED[name])


def test_store_without_rows_gets_message_without_attachment(run):
    expected = [
        ("Depot", "A@example.com, a@example.com,", "Depot_2024-01-26.xlsx", 14),
        ("Yard", None, "Yard_2024-01-26.xlsx", 1),
        ("Quiet", "b@example.com", None, 0),
    ]
    outbox_df = run("store_outbox")[
        "store_name", "mail_to", "attachment_name", "row_count"
    ]
    assert_same_rows(outbox_df, expected)


def test_mail_received_before_9am_is_picked_up_by_two_runs(run):
    runs_df = run("mail_pickup_overlap").where("found > 0").drop("search_text")
    expected = [
        (FRIDAY, date(2024, 1, 25), 1, 0, 3),
        (date(2024, 1, 29), FRIDAY, 2, 1, 4),
    ]
    assert_same_rows(runs_df, expected)
