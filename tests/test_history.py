"""Test the history queries against hand-computed results. 1 January 2024 is a Monday."""

from datetime import date, datetime

import pytest

from shelfwatch.history import queries
from shelfwatch.labels import queries as label_queries
from tests.builders import make_feed_rows, feed_row, january, write_tables
from tests.compare import assert_same_rows

HISTORY = [
    ("V000", "1", january(1), "A"),
    ("V000", "1", january(1), "A"),
    ("V000", "1", january(3), "C"),
    ("v00", "01 ", january(3), "d "),
    ("V000", "1", january(5), "D"),
    (None, "V0001", january(9), None),
    ("V000", "1", None, "D"),
    ("V000", "2", january(2), "A"),
    ("V000", "2", january(10, 12), "D"),
    ("V000", "3", None, "D"),
    (None, " ", january(1), "A"),
]
FEED = [
    feed_row("V0001", 2, "a", january(3)),
    feed_row("V0001", 2, "a", january(3)),
    feed_row("V0001", 2, "b", january(2, 23)),
    feed_row("V0002", 2, "c", january(10, 11)),
    feed_row("V0003", 2, "d", january(8)),
    feed_row("V0004", 2, "e", january(7, 23)),
    feed_row("v0001", 2, "f", january(8)),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("history"), history=HISTORY, feed=FEED
    )
    return lambda query, *args: query(spark, data_dir, *args)


def test_rows_with_same_timestamp_count_as_one_transition(run):
    expected = [
        ("v000", "start", "A", 2, 2, None),
        ("v000", "A", "D", 2, 2, (2 + 8.5) / 2),
        ("v000", "D", "D", 1, 1, 2.0),
        ("v000", "D", "C", 1, 1, 4.0),
    ]
    assert_same_rows(run(queries.action_transitions), expected)


def test_active_period_ends_at_first_delete(run):
    expected = [
        ("v0001", 1, january(1), january(3), 1),
        ("v0001", 2, january(9), None, 1),
        ("v0002", 1, january(2), january(10, 12), 1),
    ]
    assert_same_rows(run(queries.item_active_periods), expected)


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (3, 9, [("v0001", "Delete", 3, january(5))]),
        (1, 4, [("v0001", "Inactive", 4, january(3)), ("v0002", "Add", 1, january(2))]),
        (3, 10, [("v0001", "Change", 4, january(9))]),
    ],
)
def test_snapshot_diff_includes_start_and_excludes_end(run, start, end, expected):
    result_df = run(
        queries.assortment_snapshot_diff, date(2024, 1, start), date(2024, 1, end)
    )
    assert_same_rows(result_df, expected)


def test_active_item_counts_are_forward_filled(run):
    daily_counts = run(
        queries.active_items_by_day, date(2024, 1, 2), date(2024, 1, 10)
    ).collect()
    v000_counts = [row[2:] for row in sorted(daily_counts) if row.key_prefix == "v000"]
    assert v000_counts == [(2, 1, 0), (1, 0, 1), *[(1, 0, 0)] * 5, (2, 1, 0), (1, 0, 1)]
    assert len(daily_counts) == 8 * 9


def test_point_in_time_deletes_use_history_as_of_received_at(run):
    expected = [
        ("a", 2, "V0001", january(3), True, False),
        ("b", 2, "V0001", january(1), False, False),
        ("c", 2, "V0002", january(2), False, True),
        ("d", 2, "V0003", None, False, False),
        ("e", 2, "V0004", None, False, False),
    ]
    assert_same_rows(run(queries.point_in_time_deletes), expected)


def test_processing_lag_uses_calendar_days_and_monday_week_start(run):
    expected = [
        ("V000", date(2024, 1, 1), 3, 1, 1, 0.5, 1),
        ("V000", date(2024, 1, 8), 2, 1, 1, 0.0, 0),
    ]
    assert_same_rows(run(queries.feed_processing_lag), expected)


def test_handles_null_process_dates_and_missing_history(run):
    expected = [
        ("V0001", 7, 1, january(1), january(9)),
        ("V0002", 2, 0, january(2), january(10, 12)),
        ("V0003", 1, 1, None, None),
        ("V0004", 0, 0, None, None),
    ]
    assert_same_rows(run(queries.item_last_processed), expected)
    latest_df = run(label_queries.latest_process_date)["item_number", "process_date"]
    assert_same_rows(latest_df, [(row[0], row[-1]) for row in expected])
    counts_df = run(label_queries.history_lookup).groupBy("item_number").count()
    assert_same_rows(
        counts_df, [("V0001", 7), ("V0002", 2), ("V0003", 1), ("V0004", 1)]
    )


def test_mass_delete_detection_uses_trailing_28_day_baseline(spark, make_tables):
    deletes_by_day = {1: 17, 29: 3, 30: 3, 31: 2}
    rows = [
        ("V000", str(i), january(day), "D")
        for day, n in deletes_by_day.items()
        for i in range(n)
    ]
    result_df = queries.mass_delete_days(spark, make_tables(history=rows * 2).data_dir)
    assert_same_rows(
        result_df,
        [("v000", date(2024, 1, 1), 17, 0), ("v000", date(2024, 1, 30), 3, 3)],
    )


def test_delete_is_unreported_only_if_no_store_was_notified(spark, make_tables):
    before_feed = datetime(2021, 6, 1)
    before_run = january(10, 20)
    run_day = january(11)
    reported = {
        "deleted before the report": [(before_run, "D")],
        "deleted again": [(before_run, "D"), (january(15), "D")],
        "deleted before the feed began": [(before_feed, "D"), (january(15), "D")],
        "deleted by tied rows": [
            (before_run, "D"),
            (before_run, "A"),
            (run_day, "A"),
            (run_day, "D"),
        ],
        "back for good": [(run_day, "D"), (january(15), "A")],
    }
    unreported = {
        "on offer at the report": [
            (before_feed, "D"),
            (before_run, "A"),
            (run_day, "D"),
        ],
        "unknown at the report": [(january(15), "D")],
        "back, then deleted": [
            (before_feed, "D"),
            (january(12), "A"),
            (january(15), "D"),
        ],
    }
    items = reported | unreported
    tables = make_tables(
        history=[
            ("V000", name, *event) for name, events in items.items() for event in events
        ],
        feed=make_feed_rows(
            *(feed_row(f"V000{name}", received_at=january(10, 9)) for name in items)
        ),
    )
    result_df = queries.unreported_deletes(spark, tables.data_dir)[
        "item_number", "deleted_at"
    ]
    assert_same_rows(
        result_df,
        [(f"V000{name}", events[-1][0]) for name, events in unreported.items()],
    )
