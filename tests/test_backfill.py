from datetime import date

import pytest

from shelfwatch.plans import backfill
from shelfwatch.storage.folders import Folder
from tests.builders import make_feed_rows, feed_row, january
from tests.compare import assert_same_rows

THURSDAY, FRIDAY, MONDAY, TUESDAY = (date(2024, 1, day) for day in (25, 26, 29, 30))
DATES = [FRIDAY, MONDAY, TUESDAY]

# Maps the day in January a row was received to its (run date, status date).
RUNS = {
    25: (FRIDAY, THURSDAY),
    26: (MONDAY, FRIDAY),
    28: (MONDAY, FRIDAY),
    29: (TUESDAY, MONDAY),
}


@pytest.fixture
def fill(make_tables, tmp_path):
    def run_backfill(days, start_date, end_date, **options):
        feed = make_feed_rows(
            *(feed_row(f"V000{day}", received_at=january(day)) for day in days)
        )
        tables = make_tables(feed=feed)
        return backfill.backfill_reports(
            tables, start_date, end_date, str(tmp_path), **options
        )

    return run_backfill


@pytest.fixture
def assert_holds(spark, tmp_path):
    def assert_report_rows(*days):
        report_df = backfill.read_dated_report(spark, str(tmp_path))
        expected = [(*RUNS[day], f"V000{day}") for day in days]
        assert_same_rows(
            report_df.select("run_date", "status_date", "item_number"), expected
        )

    return assert_report_rows


@pytest.mark.parametrize("days_per_scan", [1, 2, 10])
def test_each_row_belongs_to_one_run(fill, assert_holds, days_per_scan):
    assert_holds()
    fill([24, *RUNS, 30], FRIDAY, TUESDAY, days_per_scan=days_per_scan)
    assert_holds(*RUNS)


def test_rerun_overwrites_only_its_run_date(fill, assert_holds):
    fill(RUNS, FRIDAY, TUESDAY, days_per_scan=10)
    fill([28], MONDAY, MONDAY)
    assert_holds(25, 28, 29)
    fill([], MONDAY, MONDAY)
    assert_holds(25, 29)


@pytest.mark.parametrize("name", [None, "late January"])
def test_interrupted_backfill_resumes_from_incomplete_date(
    fill, assert_holds, monkeypatch, name
):
    original_add_marker = Folder.add_marker

    def fail_on_monday(folder, name):
        if f"_{MONDAY}" in name:
            raise InterruptedError
        original_add_marker(folder, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "add_marker", fail_on_monday)
        fill(RUNS, FRIDAY, TUESDAY, backfill_id=name)
    assert_holds(25)

    assert fill(RUNS, FRIDAY, TUESDAY, backfill_id=name) == [MONDAY, TUESDAY]
    assert fill(RUNS, FRIDAY, TUESDAY, backfill_id=name) == ([] if name else DATES)
    assert_holds(*RUNS)
