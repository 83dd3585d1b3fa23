"""Streaming tests. Each query is restarted for every input batch, then once more with no new data."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from shelfwatch import schemas
from shelfwatch.errors import InputError
from shelfwatch.feed.workbooks import REJECTED_FILES
from shelfwatch.labels.classify import Labeller
from shelfwatch.sources.folders import stream_files, stream_table
from shelfwatch.sources.tables import Tables
from shelfwatch.storage.datasets import Dataset
from shelfwatch.storage.folders import Folder
from shelfwatch.streaming import history, items, mail, reports
from tests import awkward
from tests.builders import (
    EDGE_CASE_FILE_NAMES,
    feed_row,
    january,
    make_mailbox,
    store,
    workbook,
    write_rows,
)
from tests.compare import assert_same_rows, collect_rows

MONDAY = date(2024, 1, 29)

HISTORY_BATCHES = [
    [
        ("V000", "1", january(20), "C"),
        ("V000", "2", None, "D"),
        (None, " ", january(1), "A"),
    ],
    [("v000", "1 ", january(2), "D"), ("V000", "3", january(2), "D")],
    [("V00", "01", january(20), "d "), ("V000", "3", january(2, 9), None)],
]
EXPECTED_ITEM_STATES = [
    ("v0001", 3, january(20), 2, True),
    ("v0002", 1, None, 0, False),
    ("v0003", 2, january(2, 9), 1, False),
]
EXPECTED_DAILY_COUNTS = [
    ("v000", date(2024, 1, 2), 0, 0, 2, 1),
    ("v000", date(2024, 1, 20), 0, 1, 1, 0),
]
HISTORY_JOBS = [
    (history.follow_item_state, EXPECTED_ITEM_STATES),
    (history.follow_daily_counts, EXPECTED_DAILY_COUNTS),
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to a source directory and returns a new stream over it."""

    def write_batch(schema, rows, folder="inbox"):
        path = tmp_path / folder
        path.mkdir(exist_ok=True)
        if rows:
            write_rows(path / f"{len(list(path.iterdir()))}.parquet", schema, rows)
        return stream_table(spark, str(path), schema)

    return write_batch


@pytest.fixture
def labeller(make_tables):
    tables = make_tables(history=[("V000", "1", january(1), action) for action in "AD"])
    return Labeller.of(tables)


@pytest.mark.parametrize(("follow", "expected"), HISTORY_JOBS)
def test_late_history_rows_are_aggregated_by_event_time(
    deliver, output, follow, expected
):
    for rows in [*HISTORY_BATCHES, []]:
        result_df = follow(deliver(schemas.ITEM_HISTORY, rows), output)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(("follow", "expected"), HISTORY_JOBS)
def test_rows_are_written_exactly_once_despite_crash_during_commit(
    deliver, output, monkeypatch, follow, expected, committed
):
    original_add_marker = Folder.add_marker

    def failing_add_marker(folder, name):
        if committed:
            original_add_marker(folder, name)
        raise InterruptedError

    first_batch, second_batch, third_batch = HISTORY_BATCHES
    follow(deliver(schemas.ITEM_HISTORY, first_batch), output)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "add_marker", failing_add_marker)
        follow(deliver(schemas.ITEM_HISTORY, second_batch), output)
    assert_same_rows(
        follow(deliver(schemas.ITEM_HISTORY, third_batch), output), expected
    )


def test_labels_from_streamed_state_match_full_history(
    spark, awkward_dir, deliver, output, any_scale
):
    with pytest.raises(InputError, match="no item states"):
        Labeller.of(Tables(spark, awkward_dir, state_dir=output))

    rows = awkward.tables()["history"]
    for batch in (rows[150:], rows[:150]):
        history.follow_item_state(deliver(schemas.ITEM_HISTORY, batch), output)
    labels_from_state, labels_from_history = (
        collect_rows(Labeller.of(tables, feed=tables.feed).label(tables.feed))
        for tables in (
            Tables(spark, awkward_dir, state_dir=output),
            Tables(spark, awkward_dir),
        )
    )
    assert_same_rows(labels_from_state, labels_from_history)


def test_updates_are_deduplicated_per_day(deliver, output):
    batches = [
        [
            feed_row("V0001", 2, "a", january(9)),
            feed_row("V0001", 3, "a", january(9, 5)),
        ],
        [feed_row("V0001", 2, "b", january(30)), feed_row(" ", 3, "b", january(30))],
        [
            feed_row("v0001 ", 2, "c", january(9)),
            feed_row("V0001", 3, "c", january(9), uom=""),
        ],
        [feed_row(None)],
        [],
    ]
    for rows in batches:
        result_df = reports.stream_to_distinct_updates(
            deliver(schemas.VENDOR_FEED, rows), output
        )
    expected = [
        (date(2024, 1, 9), None),
        (date(2024, 1, 9), ""),
        (date(2024, 1, 30), None),
    ]
    assert_same_rows(result_df.select("received_day", "uom"), expected)


def test_item_tables_handle_late_and_duplicate_feed_rows(deliver, output):
    older_row = feed_row("V0001", 2, "a", january(2), sell_price=1.0)
    newer_row = feed_row("V0001", 2, "b", january(9), sell_price=2.0)
    for rows in ([newer_row], [older_row, newer_row], []):
        stream = deliver(schemas.VENDOR_FEED, rows)
        master_df = items.stream_to_item_master(stream, f"{output}/master")
        prices_df = items.stream_to_price_history(stream, f"{output}/prices")
    assert_same_rows(master_df.select("sell_price", "submissions"), [(2.0, 2)])
    assert_same_rows(
        prices_df.select("sell_price", "valid_to"), [(1.0, january(9)), (2.0, None)]
    )


def test_feed_rows_are_labelled_and_routed_incrementally(
    deliver, output, labeller, make_tables
):
    stores_df = make_tables(stores=[store("A & B", "V000", "V009", "V009")]).stores
    row = feed_row("V0001")
    late_row = feed_row("V0091", 3, "b", january(2))
    for rows in ([row], [row, late_row], []):
        stream = deliver(schemas.VENDOR_FEED, rows)
        routed_df = reports.stream_to_store_reports(
            stream, labeller, stores_df, MONDAY, output
        )
    expected = [
        ("A & B", date(2024, 1, 26), 2, 0, 2, 0),
        ("A & B", date(2024, 1, 2), 0, 0, 0, 2),
    ]
    assert_same_rows(reports.compute_daily_store_totals(routed_df), expected)


def test_each_workbook_is_processed_once_regardless_of_file_age(
    spark, tmp_path, output, labeller
):
    input_dir = tmp_path / "drop"
    input_dir.mkdir()

    def run_stream():
        file_stream = stream_files(spark, str(input_dir), output, files_per_batch=5)
        return reports.stream_to_workbook_report(file_stream, labeller, MONDAY, output)

    assert run_stream().isEmpty()
    (input_dir / "a & b.xlsx").write_bytes(workbook(("V0001",)))
    run_stream()
    (input_dir / "old.xlsx").write_bytes(workbook((), ("V0091",)))
    (input_dir / "text [1]").write_bytes(b"not a workbook")
    (input_dir / "zero.xlsx").touch()
    for name in EDGE_CASE_FILE_NAMES:
        (input_dir / name).write_bytes(workbook(("V0091",)))
    os.utime(input_dir / "old.xlsx", (0, 0))
    run_stream()

    expected = [
        ("a & b.xlsx", 2, "Add"),
        ("a & b.xlsx", 2, "Delete"),
        ("old.xlsx", 3, None),
    ]
    expected += [(name, 2, None) for name in EDGE_CASE_FILE_NAMES]
    assert_same_rows(
        run_stream().select("source_file", "source_row", "status"), expected
    )
    rejected_df = Dataset(spark, output).read(REJECTED_FILES)["source_file", "reason"]
    assert_same_rows(
        rejected_df, [("text [1]", "not_workbook"), ("zero.xlsx", "not_workbook")]
    )


@pytest.mark.parametrize("versions", [2, 16], ids=["compacted", "not compacted"])
def test_messages_and_payloads_join_regardless_of_arrival_order(
    spark, deliver, output, monkeypatch, versions
):
    monkeypatch.setattr("shelfwatch.storage.datasets.MAX_LIVE_VERSIONS", versions)
    mailbox = make_mailbox(
        ("new", january(20), "Item Updates", {"a": b"new"}),
        ("old", january(2), "Item Updates", {"a": b"old"}),
        ("early payload", january(3), "item updates", {"b": b"b", "": b"a body"}),
        ("other", january(4), "Lunch", {"c": b"c"}),
        ("broken", january(25), "Item Updates", {"a": "*broken on purpose*"}),
        ("no payload", january(26), "Item Updates", {"a": b"never sent"}),
    )
    for message_indices, payload_indices in (
        ([0, 3, 5], [2, 3]),
        ([4], [0, 5]),
        ([1, 2], [1, 4]),
        ([], []),
    ):
        landing_df = mail.stream_to_mail_landing(
            deliver(
                schemas.MAIL_MESSAGES,
                [mailbox["messages"][i] for i in message_indices],
                "messages",
            ),
            deliver(
                schemas.MAIL_ATTACHMENTS,
                [mailbox["attachments"][i] for i in payload_indices],
            ),
            output,
        )
    assert_same_rows(
        landing_df.select("filename", "content"), [("a", b"new"), ("b", b"b")]
    )
    pending_df = Dataset(spark, output).read(mail.PENDING_ENTRIES)
    assert_same_rows(pending_df.select("message_id"), [("no payload",)])
    # Each buffered payload's bytes are stored only once across all table versions.
    assert "data" not in pending_df.columns
    early_payloads_df = spark.read.parquet(f"{output}/early_payloads")
    assert_same_rows(early_payloads_df.select("message_id"), [("early payload",)] * 2)
