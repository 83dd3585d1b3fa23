"""Item numbers, prefixes, and join keys that follow the item database's comparison rules."""

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lower, rtrim, substring

from shelfwatch.functions.text import as_column
from shelfwatch.settings import PREFIX_LENGTH


def match_key(text: Column | str) -> Column:
    """Build a join key that ignores case and trailing spaces, as the item database does.

    Unlike a collated string, a plain normalized string hashes and sorts as bytes and can be stored.
    """
    return lower(rtrim(text))


def history_number() -> Column:
    """Build the full item number of a history row, treating null components as empty."""
    return concat_ws("", "proj_code", "item_no")


def history_key() -> Column:
    return match_key(history_number())


def has_history_key() -> Column:
    """Check whether a history row has a non-empty key. Cheaper than building the key."""
    return (rtrim("proj_code") != "") | (rtrim("item_no") != "")


def action_is(code: str) -> Column:
    """Check for a one-letter action code, ignoring case and trailing spaces. Never null."""
    return rtrim("action").isin(code.upper(), code.lower()).eqNullSafe(True)


def is_delete() -> Column:
    return action_is("D")


def prefix_of(item_number: Column | str) -> Column:
    """Extract an item's routing prefix. Item numbers shorter than a prefix are returned as is."""
    return substring(item_number, 1, PREFIX_LENGTH)


def has_prefix(item_number: Column | str, prefixes: Sequence[str]) -> Column:
    """Check whether the item's prefix exactly matches one of ``prefixes``; null for null input."""
    # The second predicate implies the first, but only the first can be pushed down to the scan.
    has_common_prefix = as_column(item_number).startswith(commonprefix(list(prefixes)))
    return has_common_prefix & prefix_of(item_number).isin(*prefixes)


def key_has_prefix(key: Column | str, prefixes: Sequence[str]) -> Column:
    """Check whether a join key can belong to an item number with one of ``prefixes``."""
    return rtrim(prefix_of(key)).isin(
        [prefix.lower().rstrip(" ") for prefix in prefixes]
    )
