"""Normalize vendor workbooks with varying layouts into a single typed feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    get,
    isnotnull,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from shelfwatch.errors import MissingColumnError
from shelfwatch.feed.items import with_prefix
from shelfwatch.operators.joins import lookup_join
from shelfwatch.schemas import (
    FEED_HEADERS,
    KEY_HEADER,
    PRICE,
    SHEET_COLUMNS,
    SHEET_ROW,
    TEXT,
    to_ddl,
)
from shelfwatch.settings import FEED_SHEET
from shelfwatch.sources.sheets import (
    ABSENT,
    FILE_RECORD,
    cell_number,
    cell_text,
    read_sheets,
)
from shelfwatch.storage.datasets import Dataset, Table
from shelfwatch.storage.scratch import cached

FEED = Table(
    "feed",
    f"source_file string, source_row long, message_id string, prefix string, {to_ddl(SHEET_ROW)}",
)
REJECTED_FILES = Table(
    "set_aside", "source_file string, message_id string, reason string, error string"
)

NO_KEY = "no_key"


def read_vendor_sheets(files: DataFrame, sheet: str = FEED_SHEET) -> DataFrame:
    """Read raw records from the vendor sheet in each file; see ``read_sheets``.

    ``files`` has ``file_name``, ``content`` or ``path`` and, for email attachments, ``message_id``.
    """
    message_id = (
        col("message_id") if "message_id" in files.columns else lit(None).cast(TEXT)
    )
    origin = struct(
        col("file_name").alias("source_file"), message_id.alias("message_id")
    )
    file_col = "content" if "content" in files.columns else "path"
    requests = files.select(origin.alias("origin"), file_col, lit(sheet).alias("sheet"))
    return read_sheets(requests, FEED_HEADERS).select("origin.*", "*").drop("origin")


def with_renamed_headers(records: DataFrame, renames: DataFrame) -> DataFrame:
    """Return raw records for the files in ``renames``, with renamed columns mapped in ``places``.

    ``renames`` has a ``file_name`` and a 1-based ``column_no`` for each ``suggested_header``.
    """
    entry = struct("suggested_header", col("column_no") - 1)
    renames_by_file = renames.groupBy(col("file_name").alias("source_file")).agg(
        map_from_entries(collect_list(entry)).alias("renames")
    )
    positions = zip_with(
        lit(list(FEED_HEADERS)),
        "places",
        lambda header, position: coalesce(try_element_at("renames", header), position),
    )
    renamed = lookup_join(records, renames_by_file, ["source_file"]).withColumn(
        "places", positions
    )
    return renamed.drop("renames")


def has_header(header: str) -> Column:
    return _header_position(header) != ABSENT


def missing_headers() -> Column:
    """Return the expected headers that are missing from a raw record's sheet."""
    return F.filter(
        lit(list(FEED_HEADERS)), lambda _, index: get("places", index) == ABSENT
    )


def rejection_reason() -> Column:
    """Return the reason a raw record's file is rejected, or null if it is accepted."""
    return coalesce("problem", when(~has_header(KEY_HEADER), NO_KEY))


def feed_rows(records: DataFrame) -> DataFrame:
    """Return typed rows from the accepted files, dropping empty rows.

    Columns are resolved by header, regardless of position. Missing columns are filled with nulls.
    """
    rows = records.where((col("row_no") > 1) & rejection_reason().isNull())
    columns = {"source_row": col("row_no")}
    has_value = lit(False)
    for array_col, data_type, convert in (
        ("texts", TEXT, cell_text),
        ("prices", PRICE, cell_number),
    ):
        names, headers = zip(
            *(
                (name, header)
                for name, header, col_type in SHEET_COLUMNS
                if col_type == data_type
            )
        )
        cells = [get("cells", _header_position(header)) for header in headers]
        rows = rows.withColumn(array_col, transform(array(*cells), convert))
        columns |= {name: get(array_col, index) for index, name in enumerate(names)}
        # Any cell can be read as text, so the filter need not convert text cells a second time.
        is_text = data_type == TEXT
        has_value |= (
            coalesce(*cells).isNotNull() if is_text else exists(array_col, isnotnull)
        )
    return with_prefix(rows.where(has_value).withColumns(columns)).select(FEED.columns)


def get_rejected_files(records: DataFrame) -> DataFrame:
    """Return each rejected file with its ``reason`` and any parser ``error``."""
    files = records.where(col("row_no") == FILE_RECORD).withColumn(
        "reason", rejection_reason()
    )
    return files.where(col("reason").isNotNull()).select(REJECTED_FILES.columns)


def require_all_headers(records: DataFrame) -> None:
    """Raise an error listing the expected headers that are missing from every vendor sheet.

    A single workbook may omit a column, but if all of them do, the template has changed.
    """
    sheets = records.where((col("row_no") == FILE_RECORD) & col("problem").isNull())
    header_flags = [
        bool_or(has_header(header)).alias(header) for header in FEED_HEADERS
    ]
    by_acceptance = sheets.groupBy(rejection_reason().isNull().alias("accepted")).agg(
        *header_flags
    )
    # Fall back to sheets without the key column only if no sheet was accepted.
    headers_found = max(by_acceptance.collect(), default=None)
    if headers_found and (
        missing := [header for header in FEED_HEADERS if not headers_found[header]]
    ):
        raise MissingColumnError("all vendor workbooks", missing)


def ingest_workbooks(
    files: DataFrame, output_dir: str, sheet: str = FEED_SHEET, strict: bool = False
) -> DataFrame:
    """Parse each file once, write the ``feed`` and ``set_aside`` tables, and return the feed.

    With ``strict``, nothing is written unless ``require_all_headers`` passes.
    """
    dataset = Dataset(files.sparkSession, output_dir)
    with cached(read_vendor_sheets(files, sheet)) as records:
        if strict:
            require_all_headers(records)
        dataset.replace(
            {FEED: feed_rows(records), REJECTED_FILES: get_rejected_files(records)}
        )
    return dataset.read(FEED)


def validate_workbooks(files: DataFrame, sheet: str = FEED_SHEET) -> DataFrame:
    """Validate each file and list its missing and extra headers.

    The verdict is the first of not_workbook, no_sheet, no_key, no_rows, drifted and ok that
    applies. A duplicate of an expected header counts as an extra header.
    """
    header = get(collect_list(when(col("row_no") == FILE_RECORD, col("header"))), 0)
    per_file = (
        read_vendor_sheets(files, sheet)
        .groupBy("source_file", "problem", "places")
        .agg(count_if(col("row_no") > 1).alias("data_rows"), header.alias("header"))
        .withColumn("texts", transform(array_compact("header"), cell_text))
    )
    extra_headers = F.filter(
        "texts",
        lambda text, index: ~text.isin(*FEED_HEADERS)
        | (array_position("texts", text) <= index),
    )
    verdict = (
        when(col("data_rows") == 0, "no_rows")
        .when(size(concat("missing", "extra")) > 0, "drifted")
        .otherwise("ok")
    )
    has_sheet = col("problem").isNull()
    return per_file.withColumns(
        {"missing": missing_headers(), "extra": extra_headers}
    ).select(
        col("source_file").alias("file_name"),
        coalesce(rejection_reason(), verdict).alias("verdict"),
        when(has_sheet, array_join(sort_array("missing"), "|")).alias(
            "missing_headers"
        ),
        when(has_sheet, array_join(sort_array("extra"), "|")).alias("extra_headers"),
        when(has_sheet, col("data_rows")).alias("data_rows"),
    )


def _header_position(header: str) -> Column:
    return col("places")[FEED_HEADERS.index(header)]
