"""Text normalization. A space always means U+0020; other whitespace is treated as ordinary text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    trim,
)


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def folded(text: Column | str) -> Column:
    """Normalize a name or code for comparison by trimming spaces and lowercasing."""
    return lower(trim(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or all spaces. Never null."""
    return coalesce(trim(text) == "", lit(True))


def all_filled(*columns: str) -> Column:
    """Build a filter for rows where all the given string columns are non-null and non-empty."""
    condition = lit(True)
    for name in columns:
        condition &= col(name) != ""
    return condition


def words(text: Column | str) -> Column:
    """Split text into distinct lowercase alphanumeric tokens; return an empty array for null."""
    tokens = regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{Nd}]+"), 0
    )
    return array_distinct(tokens)
