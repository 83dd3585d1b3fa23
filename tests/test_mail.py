from collections import Counter
from datetime import date

from shelfwatch.mail import audits, pickup, queries
from shelfwatch.storage.datasets import Dataset
from tests import plain
from tests.builders import january, make_mailbox, workbook
from tests.compare import assert_same_rows

MONDAY = date(2024, 1, 29)
SUBJECT = "Item Updates"


def test_lands_latest_decodable_attachments_and_records_skipped(make_tables, tmp_path):
    # Three payloads are intentionally unusable: one invalid, one empty and one missing.
    mailbox = make_mailbox(
        ("early", january(25, 23, 59), SUBJECT, {"early": b"x"}),
        ("other", january(27), "Lunch", {"menu": b"x"}),
        (
            "m1",
            january(26),
            "FW: item UPDATES",
            {"a": b"old", "A": b"upper", "../b": b"b"},
        ),
        ("m2", january(26), SUBJECT, {"a": b"new"}),
        ("m3", january(31), SUBJECT, {"a": "*cut*", "../b": "", "c": b"never arrives"}),
    )
    tables = make_tables(
        messages=mailbox["messages"], attachments=mailbox["attachments"][:-1]
    )
    output_dir = tmp_path / "out"
    expected = [("a", b"new"), ("A", b"upper"), ("../b", b"b")]
    for _ in range(2):
        landed_df = pickup.land_attachments(
            tables.messages, tables.attachments, MONDAY, str(output_dir)
        )
        assert_same_rows(landed_df.select("filename", "content"), expected)

    skipped_df = (
        Dataset(tables.spark, str(output_dir))
        .read(pickup.SKIPPED)
        .select("filename", "reason")
    )
    assert_same_rows(
        skipped_df, [("a", "invalid"), ("../b", "empty"), ("c", "missing")]
    )
    assert list(tmp_path.iterdir()) == [output_dir]


def test_unreadable_workbook_does_not_fall_back_to_older_version(make_tables, tmp_path):
    content = workbook(("V0001",))
    tables = make_tables(
        **make_mailbox(
            (
                "m1",
                january(26),
                SUBJECT,
                {"a": content, "b": content, "copy of b": content},
            ),
            ("m2", january(27), SUBJECT, {"a": b"not a workbook"}),
        )
    )
    feed_df = pickup.ingest_mail(
        tables.messages, tables.attachments, MONDAY, str(tmp_path)
    )
    assert_same_rows(
        feed_df.select("source_file", "message_id"), [("b", "m1"), ("copy of b", "m1")]
    )


def test_audit_reports_one_outcome_per_attachment_in_run(make_tables):
    # All payloads after the first three are intentionally unreadable or missing.
    content = workbook(("V0001",), ("V0002",))
    files = {
        "a": content,
        "bare": workbook(),
        "keyless": workbook(("x",), headers=["Item"]),
    }
    files |= {
        "text": b"not a workbook",
        "b": "*cut*",
        "blank": "",
        "lost": b"never arrives",
    }
    mailbox = make_mailbox(
        ("early", january(25), SUBJECT, {"early": content}),
        ("m1", january(26), SUBJECT, {"a": content, "b": workbook(("V0003",))}),
        ("m2", january(27), SUBJECT, files),
    )
    tables = make_tables(
        messages=mailbox["messages"], attachments=mailbox["attachments"][:-1]
    )
    outcomes_df = audits.audit_attachment_outcomes(
        tables.messages, tables.attachments, MONDAY
    )
    expected = [
        ("m1", "a", "superseded", 0),
        ("m1", "b", "loaded", 1),
        ("m2", "a", "loaded", 2),
        ("m2", "bare", "no_rows", 0),
        ("m2", "keyless", "no_key", 0),
        ("m2", "text", "not_workbook", 0),
        ("m2", "b", "invalid", 0),
        ("m2", "blank", "empty", 0),
        ("m2", "lost", "missing", 0),
    ]
    assert_same_rows(
        outcomes_df.select("message_id", "filename", "fate", "feed_rows"), expected
    )


def test_loaded_attachment_row_counts_match_sample_feed(spark, sample_dir, empty_dir):
    files = plain.load_latest_attachments(sample_dir, date(2024, 1, 26))
    feed = plain.parse_feed({name: content for name, (_, content) in files.items()})
    row_counts = Counter(row["source_file"] for row in feed)
    expected = [(files[name][0], name, count) for name, count in row_counts.items()]
    loaded_df = queries.attachment_load_statuses(spark, sample_dir).where(
        "fate = 'loaded'"
    )
    assert_same_rows(loaded_df.select("message_id", "filename", "feed_rows"), expected)
    assert queries.attachment_load_statuses(spark, empty_dir).isEmpty()


def test_sample_mailbox_ingestion_matches_python_reference(spark, large_sample_dir):
    files = plain.load_latest_attachments(large_sample_dir, date(2024, 1, 26))
    expected = [
        row | {"message_id": files[row["source_file"]][0]}
        for row in plain.parse_feed(
            {name: content for name, (_, content) in files.items()}
        )
    ]
    result = queries.mailbox_feed_ingest(spark, large_sample_dir)
    assert_same_rows(result, plain.select_columns(expected, result.columns))
