from datetime import date
from pathlib import Path

import pytest

from shelfwatch.errors import MissingColumnError, RoutingConfigError
from shelfwatch.feed.workbooks import REJECTED_FILES
from shelfwatch.plans import queries
from shelfwatch.plans.daily import run_daily, run_on_folder, start_run
from shelfwatch.schemas import FEED_HEADERS, REPORT_HEADERS
from shelfwatch.settings import Settings
from tests import plain
from tests.builders import (
    EDGE_CASE_FILE_NAMES,
    config,
    make_store_config,
    january,
    make_mailbox,
    workbook,
)
from tests.compare import assert_same_rows

FRIDAY, SUNDAY, MONDAY, TUESDAY = (date(2024, 1, day) for day in (26, 28, 29, 30))
REPORTS_DIR = "daily/2024-01-29_active/1/reports"

ROUTING_CONFIG = config(
    make_store_config("Depot & Co", "V001", "V000", "V001"),
    make_store_config("Yard", "V009"),
    make_store_config("Quiet", "ZZZZ"),
    make_store_config("Off", "V000", process=False),
)
FILES = {
    "b.xlsx": workbook(("V000new",), ("V001gone",)),
    "a.xlsx": workbook(("V009other",), ("V000known",)),
    "logo.png": b"not a workbook",
}
EXPECTED_MESSAGES = [
    ("Depot & Co", "Depot & Co_2024-01-26.xlsx", 4),
    ("Yard", "Yard_2024-01-26.xlsx", 1),
    ("Quiet", None, 0),
]


@pytest.fixture
def tables_with(make_tables):
    return lambda files: make_tables(
        history=[("V001", "gone", january(1), "D")],
        catalog=[("V000known", "2023-01-01")],
        routing_configs=[("active", ROUTING_CONFIG), ("draft", "{")],
        **make_mailbox(("m1", january(26, 8), "Item Updates", files)),
    )


def get_outbox_messages(run):
    return run.outbox().select("store_name", "attachment_name", "row_count")


def get_report_mtimes(output_dir, run_date=MONDAY):
    reports_dir = output_dir / f"daily/{run_date}_active/1/reports"
    return {path.name: path.stat().st_mtime_ns for path in reports_dir.iterdir()}


def test_daily_run_routes_ordered_rows_to_each_store(tables_with, tmp_path):
    run = run_daily(tables_with(FILES), MONDAY, "active", str(tmp_path))
    expected = [
        ("Depot & Co", 1, FRIDAY, "V001gone", "Delete"),
        ("Depot & Co", 2, FRIDAY, "V000known", "Change"),
        ("Depot & Co", 3, FRIDAY, "V000new", "Add"),
        ("Depot & Co", 4, FRIDAY, "V001gone", "Delete"),
        ("Yard", 1, FRIDAY, "V009other", None),
    ]
    columns = ("store_name", "row_no", "status_date", "item_number", "status")
    assert_same_rows(run.workbook_rows().select(*columns), expected)
    assert_same_rows(get_outbox_messages(run), EXPECTED_MESSAGES)
    assert get_report_mtimes(tmp_path).keys() == {
        name for _, name, _ in EXPECTED_MESSAGES if name
    }
    paths = [
        (name and f"file:{tmp_path}/{REPORTS_DIR}/{name}",)
        for _, name, _ in EXPECTED_MESSAGES
    ]
    assert_same_rows(run.outbox().select("attachment_path"), paths)
    error = "BadZipFile('File is not a zip file')"
    assert_same_rows(
        run.ingest.read(REJECTED_FILES), [("logo.png", "m1", "not_workbook", error)]
    )


def test_run_reports_unusable_files_and_empty_routes(tables_with, tmp_path):
    tables = tables_with(FILES | {"cut.xlsx": "*broken on purpose*"})
    run = start_run(tables, MONDAY, "active", str(tmp_path))
    run.prepare_from_mail()
    expected_unusable = [
        ("logo.png", "m1", "not_workbook"),
        ("cut.xlsx", "m1", "invalid"),
    ]
    assert_same_rows(run.unusable_files().drop("error"), expected_unusable)
    assert_same_rows(
        run.empty_routes().select("store_name", "prefix"), [("Quiet", "ZZZZ")]
    )


def test_failed_run_queues_no_messages_and_resumes_on_restart(tables_with, tmp_path):
    tables = tables_with(FILES)
    run = start_run(tables, MONDAY, "active", str(tmp_path))
    run.prepare_from_mail()
    run.write_workbooks(tables.spark.createDataFrame([("Depot & Co",)], ["store_name"]))
    initial_mtimes = get_report_mtimes(tmp_path)

    # Create a directory at the second workbook's path so that its write task fails.
    blocking_dir = tmp_path / REPORTS_DIR / "Yard_2024-01-26.xlsx"
    blocking_dir.mkdir()
    with pytest.raises(Exception, match="Yard_2024-01-26.xlsx"):
        run.deliver()
    assert run.outbox().isEmpty()

    blocking_dir.rmdir()
    for _ in range(2):
        run = run_daily(tables, MONDAY, "active", str(tmp_path))
        assert_same_rows(get_outbox_messages(run), EXPECTED_MESSAGES)
    assert run.workbook_rows().count() == 5
    assert initial_mtimes.items() < get_report_mtimes(tmp_path).items()


def test_new_run_excludes_previous_reports(tables_with, tmp_path):
    tables = tables_with(FILES)
    run_daily(tables, MONDAY, "active", str(tmp_path))
    run = run_daily(tables, TUESDAY, "active", str(tmp_path))
    assert not get_report_mtimes(tmp_path, TUESDAY)
    assert run.outbox().isEmpty() and run.workbook_rows().isEmpty()
    assert len(get_report_mtimes(tmp_path)) == 2


def test_later_runs_do_not_duplicate_messages_or_modify_workbooks(
    spark, make_tables, tmp_path
):
    def make_tables_for_days(*days):
        messages = (
            (
                f"m{day}",
                january(day, 8),
                "Item Updates",
                {"a": workbook((f"V009 sent {day}",))},
            )
            for day in days
        )
        routing_config = config(make_store_config("Yard", "V009"))
        return make_tables(
            routing_configs=[("active", routing_config)], **make_mailbox(*messages)
        )

    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/a").write_bytes(workbook(("V009 trial",)))
    output_dir = str(tmp_path / "out")
    run_daily(make_tables_for_days(26), MONDAY, "active", output_dir)
    run_on_folder(
        make_tables_for_days(), str(tmp_path / "drop"), MONDAY, "active", output_dir
    )
    for run_date in (MONDAY, TUESDAY, MONDAY):
        run_daily(make_tables_for_days(26, 29), run_date, "active", output_dir)

    def read_item_number(path):
        content = Path(path.removeprefix("file:")).read_bytes()
        return plain.read_sheet(content, "Add_Update")[1]["E"]

    outbox_rows = spark.read.parquet(f"{output_dir}/daily/*/*/outbox").collect()
    expected = [
        ("Yard_2024-01-26.xlsx", "V009 sent 26"),
        ("Yard_2024-01-29.xlsx", "V009 sent 29"),
    ]
    actual = [
        (row.attachment_name, read_item_number(row.attachment_path))
        for row in outbox_rows
    ]
    assert_same_rows(actual, expected)


def test_trial_run_ingests_or_rejects_every_file(tables_with, tmp_path):
    input_dir = tmp_path / "drop"
    input_dir.mkdir()
    (input_dir / "zero.xlsx").touch()
    args = tables_with({}), str(input_dir), SUNDAY, "active", str(tmp_path / "out")
    assert run_on_folder(*args).outbox().count() == len(EXPECTED_MESSAGES)

    for name in EDGE_CASE_FILE_NAMES:
        (input_dir / name).write_bytes(workbook(("V009x",)))
    run = run_on_folder(*args)
    assert run.routed_rows().count() == len(EDGE_CASE_FILE_NAMES)
    assert_same_rows(
        run.unusable_files()["source_file", "reason"], [("zero.xlsx", "not_workbook")]
    )


def test_queues_message_per_store_when_attachments_are_unreadable(
    tables_with, tmp_path
):
    run = run_daily(
        tables_with({"logo.png": b"not a workbook"}), MONDAY, "active", str(tmp_path)
    )
    assert_same_rows(
        get_outbox_messages(run), [(name, None, 0) for name, _, _ in EXPECTED_MESSAGES]
    )


@pytest.mark.parametrize("config_name", ["draft", "absent"])
def test_invalid_config_fails_before_writing_output(tables_with, tmp_path, config_name):
    with pytest.raises(RoutingConfigError, match=config_name):
        run_daily(tables_with(FILES), MONDAY, config_name, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_column_missing_from_all_files_fails_run_until_provided(tables_with, tmp_path):
    files = {"a.xlsx": workbook(("V0001",), headers=FEED_HEADERS[:-1])}
    with pytest.raises(MissingColumnError, match="Cost Price"):
        run_daily(tables_with(files), MONDAY, "active", str(tmp_path))
    run = run_daily(tables_with(FILES), MONDAY, "active", str(tmp_path))
    assert_same_rows(get_outbox_messages(run), EXPECTED_MESSAGES)


def test_trial_run_rereads_input_directory(tables_with, tmp_path):
    input_dir = tmp_path / "drop"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    args = tables_with({}), str(input_dir), SUNDAY, "active", str(output_dir)
    assert run_on_folder(*args).summary().isEmpty()

    for name, content in FILES.items():
        (input_dir / name).write_bytes(content)
    summary_df = run_on_folder(
        *args, Settings(report_sheet="S", report_header=True)
    ).summary()
    expected = [("Depot & Co", 1, 1, 2, 0), ("Yard", 0, 0, 0, 1), ("Quiet", 0, 0, 0, 0)]
    assert_same_rows(
        summary_df.select("store_name", *summary_df.columns[-4:]), expected
    )
    workbook_path = (
        output_dir / "trial/2024-01-28_active/2/reports/Yard_2024-01-27.xlsx"
    )
    sheet = plain.read_sheet(workbook_path.read_bytes(), "S")
    assert tuple(sheet[1].values()) == REPORT_HEADERS


def test_sample_run_matches_python_reference(spark, sample_dir, any_scale):
    expected = [
        (name, row_no, f"{name}_2024-01-26.xlsx", *row)
        for name, rows in plain.build_daily_reports(
            sample_dir, FRIDAY, "active"
        ).items()
        for row_no, row in enumerate(rows, 1)
    ]
    assert_same_rows(queries.daily_store_reports(spark, sample_dir), expected)
