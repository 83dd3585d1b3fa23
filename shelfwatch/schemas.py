"""Schema definitions for the input tables and the report."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfwatch.errors import MissingColumnError

TEXT = StringType()
PRICE = DoubleType()
TIME = TimestampNTZType()

# Vendor sheet columns: (column name, sheet header, data type).
SHEET_COLUMNS = (
    ("item_number", "Item Number", TEXT),
    ("vendor_name", "Vendor Name", TEXT),
    ("item_name", "Item Name", TEXT),
    ("mfr_name", "Mfr Name", TEXT),
    ("part_number", "Part Number", TEXT),
    ("uom", "UOM", TEXT),
    ("vendor_part_number", "Vendor Part Number", TEXT),
    ("sell_price", "Sell Price", PRICE),
    ("contract_number", "Contract Number", TEXT),
    ("bpa_number", "BPA Number", TEXT),
    ("sin", "SIN", TEXT),
    ("price_category", "Price Category", TEXT),
    ("sched_price", "Sched Price", PRICE),
    ("cost_price", "Cost Price", PRICE),
)
FEED_COLUMNS = tuple(name for name, _, _ in SHEET_COLUMNS)
FEED_HEADERS = tuple(header for _, header, _ in SHEET_COLUMNS)
KEY_HEADER = "Item Number"

# Lineage columns of a feed row. Rows that match on both are duplicates from a file loaded twice.
LINEAGE = ("source_file", "source_row")

# Sort key that defines the arrival order of feed rows.
ARRIVAL_ORDER = ("received_at", *LINEAGE)

# Report columns in output order: (column name, store workbook header, data type).
REPORT_LAYOUT = (
    ("prefix", "Edd Prefix", TEXT),
    ("status_date", "Status Date", DateType()),
    ("vendor_name", "Vendor Name", TEXT),
    ("status", "Item Add or Change", TEXT),
    ("item_number", "Item Number", TEXT),
    ("item_name", "Item Name", TEXT),
    ("mfr_name", "Mfr Name", TEXT),
    ("part_number", "Part Number", TEXT),
    ("uom", "UOM", TEXT),
    ("vendor_part_number", "Vendor Part Number", TEXT),
    ("sell_price", "Sell Price", PRICE),
)
REPORT_COLUMNS = tuple(name for name, _, _ in REPORT_LAYOUT)
REPORT_HEADERS = tuple(header for _, header, _ in REPORT_LAYOUT)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


REPORT = _struct(**{name: data_type for name, _, data_type in REPORT_LAYOUT})
SHEET_ROW = _struct(**{name: data_type for name, _, data_type in SHEET_COLUMNS})
ARRIVAL = _struct(source_file=TEXT, source_row=LongType(), received_at=TIME)
VENDOR_FEED = StructType([*SHEET_ROW, *ARRIVAL])
ITEM_HISTORY = _struct(proj_code=TEXT, item_no=TEXT, process_date=TIME, action=TEXT)
ITEM_CATALOG = _struct(part_no=TEXT, catalog_date=TEXT)
MAIL_MESSAGES = _struct(
    message_id=TEXT,
    received_at=TIME,
    subject=TEXT,
    mime_parts=ArrayType(_struct(filename=TEXT, attachment_id=TEXT)),
)
MAIL_ATTACHMENTS = _struct(message_id=TEXT, attachment_id=TEXT, data=TEXT)
WORKBOOK_FILES = _struct(file_name=TEXT, modified_at=TIME, content=BinaryType())
STORES = _struct(
    store_name=TEXT,
    enabled=BooleanType(),
    routes=ArrayType(_struct(vendor_label=TEXT, prefix=TEXT)),
    mail_to=TEXT,
    mail_cc=TEXT,
    from_reply_to=TEXT,
    body_html=TEXT,
)
ROUTING_CONFIGS = _struct(config_name=TEXT, body=TEXT)


def to_ddl(fields: Iterable[StructField]) -> str:
    """Format fields as a DDL schema string that can be combined with other column definitions."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in fields
    )


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnError`` listing all missing columns."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise MissingColumnError(source, missing)
    return df
