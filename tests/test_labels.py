from datetime import date

import pytest

from shelfwatch.errors import MissingColumnError
from shelfwatch.feed.items import get_tracked_item_numbers
from shelfwatch.labels import classify, report, trace
from shelfwatch.schemas import FEED_COLUMNS, REPORT_COLUMNS
from shelfwatch.sources.tables import Tables
from tests.builders import make_feed_rows, feed_row, january, write_tables
from tests.compare import assert_same_rows, collect_rows

MONDAY = date(2024, 1, 29)
CATALOG_DATE = "2024-01-15"

# Item -> (feed row count, history as (day, action) pairs, catalog dates, expected labels).
CASES = {
    "new": (1, [], [], "Add"),
    "known": (1, [], [CATALOG_DATE], "Change"),
    "empty date": (1, [], [""], "Add"),
    "null date": (1, [], [None], "Add"),
    "space for a date": (1, [], [" "], "Add"),
    "delete beats change": (1, [(1, "A"), (2, "D")], [CATALOG_DATE], "Delete"),
    "delete beats add": (1, [(1, "D")], [], "Delete"),
    "added again": (1, [(1, "D"), (2, "A")], [CATALOG_DATE], "Change"),
    "history alone is no change": (1, [(1, "D"), (2, "A")], [], "Add"),
    "undated delete": (1, [(None, "D")], [CATALOG_DATE], "Change"),
    "undated add": (1, [(None, "A"), (1, "D")], [], "Delete"),
    "null action supersedes": (1, [(1, "D"), (2, None)], [CATALOG_DATE], "Change"),
    "tie": (1, [(2, "D"), (2, "A")], [CATALOG_DATE], "Change Delete"),
    "tie of equal labels": (1, [(2, "A"), (2, "C")], [], "Add Add"),
    "listed twice": (1, [], [CATALOG_DATE, ""], "Add Change"),
    "sent twice": (2, [], [CATALOG_DATE], "Change Change"),
    "all twice": (
        2,
        [(2, "D"), (2, "A")],
        [CATALOG_DATE, ""],
        "Add " * 2 + "Change " * 2 + "Delete " * 4,
    ),
}


def build_change_report(tables, **options):
    return report.change_report(
        tables.feed, tables.history, tables.catalog, MONDAY, **options
    )


@pytest.fixture(scope="module")
def report_of_cases(spark, tmp_path_factory):
    feed, history, catalog = [], [], []
    for name, (feed_row_count, actions, catalog_dates, _) in CASES.items():
        feed += [feed_row(f"V000{name}")] * feed_row_count
        history += [
            ("V000", name, day and january(day), action) for day, action in actions
        ]
        catalog += [(f"V000{name}", date_str) for date_str in catalog_dates]
    tmp_dir = tmp_path_factory.mktemp("cases")
    data_dir = write_tables(
        tmp_dir, feed=make_feed_rows(*feed), history=history, catalog=catalog
    )
    return build_change_report(Tables(spark, data_dir)).collect()


@pytest.mark.parametrize("name", CASES)
def test_assigns_expected_labels(report_of_cases, name):
    statuses = [
        row.status for row in report_of_cases if row.item_number == f"V000{name}"
    ]
    assert sorted(statuses) == CASES[name][-1].split()


def test_key_and_action_matching_rules(make_tables):
    cases = [
        ("V000k1", None, "V000k1", "D", "Delete"),
        ("V000k2", "V000", "k2 ", "D", "Delete"),
        ("V000k3", "v000", "K3", "D", "Delete"),
        ("V000k4", "V000", "k4", "d ", "Delete"),
        ("V000k5", "V000 ", "k5", "D", "Add"),
        ("V000'); --", "V000", "'); --", "D", "Delete"),
        ("V009k6", "V009", "k6", "D", None),
        ("v000k7", "V000", "k7", "D", None),
        (None, None, None, "D", None),
    ]
    tables = make_tables(
        feed=make_feed_rows(*(feed_row(case[0]) for case in cases)),
        history=[
            (code, number, january(1), action) for _, code, number, action, _ in cases
        ],
    )
    result = build_change_report(tables).select("item_number", "status")
    assert_same_rows(result, [(case[0], case[-1]) for case in cases])


def test_untracked_prefix_case_variant_does_not_fan_out(make_tables):
    tables = make_tables(
        feed=make_feed_rows(feed_row("AB12x"), feed_row("ab12x"), feed_row("V000x")),
        catalog=[("AB12X", CATALOG_DATE)] * 2,
    )
    result = build_change_report(tables, prefixes=["AB12"])
    assert tuple(result.columns) == REPORT_COLUMNS
    expected = [("AB12", "Change"), ("AB12", "Change"), ("ab12", None), ("V000", None)]
    assert_same_rows(result.select("prefix", "status"), expected)


def test_large_join_fan_out_produces_all_rows(make_tables, at_scale):
    tables = make_tables(
        feed=[feed_row("V0001")] * 3,
        history=[("V000", "1", january(1), action) for action in "D" * 300 + "C" * 700],
        catalog=[("V0001", CATALOG_DATE)] * 40 + [("V0001", None)] * 10,
    )
    expected = [
        ("Delete", 3 * 300 * 50),
        ("Change", 3 * 700 * 40),
        ("Add", 3 * 700 * 10),
    ]
    assert_same_rows(build_change_report(tables).groupBy("status").count(), expected)


@pytest.mark.parametrize("column", FEED_COLUMNS)
def test_missing_feed_column_raises_with_column_name(spark, empty_dir, column):
    tables = Tables(spark, empty_dir)
    with pytest.raises(MissingColumnError, match=column):
        report.change_report(
            tables.feed.drop(column), tables.history, tables.catalog, MONDAY
        )


def test_label_evidence_matches_classification(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    evidence_df = trace.build_label_evidence(
        get_tracked_item_numbers(tables.feed), tables.history, tables.catalog
    )
    classified_df = classify.classify_items(tables.feed, tables.history, tables.catalog)
    assert_same_rows(
        classified_df, collect_rows(evidence_df.select("item_number", "status"))
    )
