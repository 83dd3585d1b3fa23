"""Default business settings. Every job accepts overrides as arguments."""

from dataclasses import dataclass
from datetime import date

PREFIX_LENGTH = 4

# Item number prefixes whose items get a status label.
TRACKED_PREFIXES = ("V000", "V001", "V002", "V003", "V004", "V005", "V006", "V007")

# Text expected in vendor email subjects, and the input and output sheet names.
MAIL_SUBJECT = "Item Updates"
FEED_SHEET = "Vendor_data"
REPORT_SHEET = "Add_Update"

# Default run date for the predefined queries.
RUN_DATE = date(2024, 1, 29)


@dataclass(frozen=True)
class Settings:
    """Container for the settings above, for jobs that need several of them."""

    tracked_prefixes: tuple[str, ...] = TRACKED_PREFIXES
    mail_subject: str = MAIL_SUBJECT
    feed_sheet: str = FEED_SHEET
    report_sheet: str = REPORT_SHEET
    report_header: bool = False
