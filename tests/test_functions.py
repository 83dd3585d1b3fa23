import base64
from datetime import date, datetime, timedelta

import pytest

from shelfwatch.functions import dates, keys, names, payloads, text
from shelfwatch.session import configured


@pytest.fixture
def evaluate(spark):
    """Provide a function that evaluates a column expression and returns {input: result}."""

    def evaluate_expr(expr_fn, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        return dict(
            zip(cases, (row[0] for row in df.select(expr_fn(df.value)).collect()))
        )

    return evaluate_expr


def test_status_date_looks_back_three_days_only_on_monday(evaluate):
    cases = {
        date(2024, 1, 29): date(2024, 1, 26),
        date(2024, 1, 30): date(2024, 1, 29),
        date(2024, 1, 27): date(2024, 1, 26),
        date(2024, 1, 28): date(2024, 1, 27),
        date(2024, 1, 1): date(2023, 12, 29),
        date(2024, 3, 1): date(2024, 2, 29),
    }
    assert evaluate(dates.status_date_of, cases, "date") == cases


def test_business_days_between_matches_brute_force_count(evaluate):
    days = [date(1969, 12, 22) + timedelta(offset) for offset in range(20)]
    cases = {
        (start, end): sum(start < day < end and day.weekday() < 5 for day in days)
        for start in days
        for end in days
    }

    def count_business_days(date_range):
        return dates.business_days_between(date_range.start, date_range.end)

    assert (
        evaluate(count_business_days, cases, "struct<start: date, end: date>") == cases
    )


def test_parses_only_valid_complete_dates(evaluate):
    leap_day = date(2024, 2, 29)
    valid = ["2024-02-29", "2024/02/29", "02-29-2024", "02-29-2024 23:59:59"]
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "2024-02/29",
        "02-29-2024 24:00:00",
        "2024-02-29\n",
    ]
    invalid += ["2024-02-29 10:00:00", "0000-01-01", "２０２４-02-29", "2024", "", None]
    cases = dict.fromkeys(valid, leap_day) | dict.fromkeys(invalid)
    assert evaluate(dates.parse_date_text, cases) == cases


def test_has_catalog_date_accepts_any_non_space_text(evaluate):
    cases = {
        None: False,
        "": False,
        "  ": False,
        "\t": True,
        "pending": True,
        "1900-01-01": True,
    }
    assert evaluate(dates.has_catalog_date, cases) == cases


def test_has_catalog_date_treats_sentinel_date_as_missing(evaluate):
    date_cases = {None: False, date(1900, 1, 1): False, date(2024, 1, 1): True}
    assert evaluate(dates.has_catalog_date, date_cases, "date") == date_cases
    timestamp_cases = {datetime(1900, 1, 1): False, datetime(1900, 1, 1, 8): True}
    assert (
        evaluate(dates.has_catalog_date, timestamp_cases, "timestamp_ntz")
        == timestamp_cases
    )


def test_elapsed_time_ignores_daylight_saving(spark, evaluate):
    cases = {(datetime(2023, 3, 12), datetime(2023, 3, 12, 2, 30)): 9_000}
    data_type = "struct<start: timestamp_ntz, end: timestamp_ntz>"
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            evaluate(
                lambda col: dates.seconds_between(col.start, col.end), cases, data_type
            )
            == cases
        )


def test_match_key_normalizes_only_case_and_trailing_spaces(evaluate):
    cases = {
        "V000É  ": "v000é",
        " V0 0": " v0 0",
        "V\t": "v\t",
        "V\xa0": "v\xa0",
        None: None,
    }
    assert evaluate(keys.match_key, cases) == cases


def test_prefixes_match_exactly(evaluate):
    cases = {
        "AB12x": True,
        "CD34": True,
        "ab12x": False,
        " AB12": False,
        "AB1": False,
        None: None,
    }
    assert evaluate(lambda col: keys.has_prefix(col, ["AB12", "CD34"]), cases) == cases


def test_words_returns_distinct_alphanumeric_tokens(evaluate):
    cases = {
        'Bolt, 3/4" BOLT_é 工業用': ["bolt", "3", "4", "é", "工業用"],
        "½ --": [],
        None: [],
    }
    assert evaluate(text.words, cases) == cases


def test_payloads_decode_with_and_without_padding(evaluate):
    contents = [bytes(range(256 - size, 256)) for size in (1, 2, 3, 4, 200)]
    padded = {
        base64.urlsafe_b64encode(content).decode(): content for content in contents
    }
    cases = padded | {
        encoded.rstrip("="): content for encoded, content in padded.items()
    }
    assert evaluate(payloads.decode_payload, cases) == cases
    assert set(evaluate(payloads.payload_outcome, cases).values()) == {"ok"}


def test_payload_outcome_distinguishes_empty_from_invalid(evaluate):
    # These payloads are intentionally malformed.
    invalid = [
        "Y",
        "YQ=",
        "YQ===",
        "====",
        "Y=Q=",
        "a+/b",
        "YQ==\n",
        " YQ",
        "éé",
        "YWJj*cut*",
    ]
    cases = {None: "empty", "": "empty"} | dict.fromkeys(invalid, "invalid")
    assert evaluate(payloads.payload_outcome, cases) == cases


def test_formats_attachment_name_and_report_subject(evaluate):
    report_date = dates.date_literal(date(2024, 1, 5))
    assert evaluate(lambda col: names.attachment_name(col, report_date), ["A & B"]) == {
        "A & B": "A & B_2024-01-05.xlsx"
    }
    assert evaluate(lambda col: names.report_subject(col, report_date), ["A"]) == {
        "A": "A Item Add/Change/Delete Report 2024-01-05 "
    }
