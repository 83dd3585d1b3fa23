"""Attachment names and email subjects for store reports."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit


def attachment_name(store_name: Column | str, status_date: Column) -> Column:
    return concat(store_name, lit("_"), status_date.cast("string"), lit(".xlsx"))


def report_subject(store_name: Column | str, status_date: Column) -> Column:
    """Build the email subject for a store's report, including a trailing space."""
    title = lit(" Item Add/Change/Delete Report ")
    return concat(store_name, title, status_date.cast("string"), lit(" "))
