"""Exceptions raised for invalid job input."""

from collections.abc import Iterable


class InputError(ValueError):
    """Non-retryable error caused by invalid job input."""


class MissingColumnError(InputError):
    """A table or a set of workbooks is missing required columns."""

    def __init__(self, source: str, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(f"missing from {source}: {', '.join(self.columns)}")


class RoutingConfigError(InputError):
    """The requested routing config does not exist or is invalid."""
