"""Business calendar (Monday to Friday, no holidays), date formats and date parsing.

Timestamps are timezone-naive, and nothing here depends on the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_sub,
    datediff,
    floor,
    greatest,
    least,
    lit,
    next_day,
    regexp_replace,
    rtrim,
    translate,
    typeof,
    weekday,
    when,
)

from shelfwatch.functions.text import as_column

# Date formats for file names and subjects, mail searches, and sheet cells.
ISO_DATE = "yyyy-MM-dd"
SEARCH_DATE = "yyyy/MM/dd"
CELL_DATE = "MM-dd-yyyy"
CELL_DATETIME = "MM-dd-yyyy HH:mm:ss"

SECONDS_PER_DAY = 86_400

_MONDAY, _FRIDAY = 0, 4
_FIRST_MONDAY = date(1, 1, 1)

_YEAR_FIRST = r"\A\d{4}([-/])\d\d\1\d\d\z"
_MONTH_FIRST = r"\A(\d\d-\d\d)-(\d{4})(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of the Python and JVM time zones."""
    return lit(day.isoformat()).cast("date")


def status_date_of(run_date: Column | date) -> Column:
    """Return the date a run reports on: Friday for a Monday run, otherwise the previous day."""
    day = date_literal(run_date) if isinstance(run_date, date) else run_date
    return date_sub(day, when(weekday(day) == _MONDAY, 3).otherwise(1))


def next_business_day(day: Column) -> Column:
    return when(weekday(day) < _FRIDAY, date_add(day, 1)).otherwise(
        next_day(day, "Mon")
    )


def is_business_day(day: Column) -> Column:
    return weekday(day) <= _FRIDAY


def business_days(first: date, last: date) -> list[date]:
    """List the business days from ``first`` to ``last``, inclusive."""
    days = (first + timedelta(offset) for offset in range((last - first).days + 1))
    return [day for day in days if day.weekday() <= _FRIDAY]


def business_days_between(start: Column, end: Column) -> Column:
    """Count the business days between two dates, excluding both endpoints."""

    def count_weekdays_before(day: Column) -> Column:
        whole_weeks = floor(datediff(day, date_literal(_FIRST_MONDAY)) / 7)
        return whole_weeks * 5 + least(weekday(day), lit(5))

    return greatest(
        count_weekdays_before(end) - count_weekdays_before(date_add(start, 1)), lit(0)
    ).cast("int")


def day_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds as an exact decimal, so that sums do not depend on row order."""
    return (end - start).cast("decimal(20, 6)")


def parse_date_text(text: Column) -> Column:
    """Parse a date in any of the four formats above; return null if it is invalid or incomplete."""
    iso = when(text.rlike(_YEAR_FIRST), translate(text, "/", "-")).when(
        text.rlike(_MONTH_FIRST), regexp_replace(text, _MONTH_FIRST, "$2-$1")
    )
    return when(~iso.startswith("0000"), iso.try_cast("date"))


def has_catalog_date(value: Column | str) -> Column:
    """Check whether a catalog date is populated, even if it is unparseable. Never null.

    A string is populated if it contains anything other than spaces. In date columns, the item
    database stores blanks as its zero date, 1900-01-01.
    """
    text = rtrim(as_column(value).cast("string"))
    is_zero_date = (typeof(value) != "string") & text.isin(
        "1900-01-01", "1900-01-01 00:00:00"
    )
    return coalesce((text != "") & ~is_zero_date, lit(False))
