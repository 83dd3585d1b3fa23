"""Write numbered rows to Excel workbooks of any size and read them back.

Rows are serialized to XML in the JVM and compressed in bounded segments across the cluster. Each
file is then written by a single task, which only concatenates that workbook's compressed segments.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    explode,
    floor,
    get,
    least,
    lit,
    raise_error,
    regexp_replace,
    replace,
    sequence,
    struct,
    timestamp_add,
    timestamp_diff,
    trim,
    url_encode,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfwatch.errors import InputError
from shelfwatch.sinks import xlsx
from shelfwatch.sources import sheets
from shelfwatch.storage.archives import Segment
from shelfwatch.storage.folders import Folder
from shelfwatch.storage.task_files import create_file

MAX_SHEET_ROWS = 1_048_576

# Excel limits sheet names to 31 characters; leave room for the overflow sheet suffix.
_SHEET_NAME_PATTERN = re.compile(r"[^\\/?*:\[\]]{1,25}")
_CELL_TYPES = (StringType, NumericType, DateType, TimestampNTZType)
_MILLIS_PER_DAY = 86_400_000

_SEGMENT_ROWS = 4_096
_SEGMENT_KEYS = ("workbook", "sheet_no", "segment_no")
_SEGMENT_SCHEMA = (
    "workbook string, sheet_no long, segment_no long, data binary, crc long, size long"
)


@dataclass(frozen=True)
class SheetLayout:
    """Sheet layout with up to 26 ``columns`` and optional ``headers``.

    Supports string, numeric, date and timestamp_ntz columns. Timestamps have millisecond precision.
    Rows beyond the sheet's capacity overflow to ``<name>_2``, ``<name>_3`` and so on.
    """

    name: str
    columns: StructType
    headers: tuple[str, ...] = ()
    max_rows: int = MAX_SHEET_ROWS

    def __post_init__(self) -> None:
        if not _SHEET_NAME_PATTERN.fullmatch(self.name):
            raise InputError(f"a sheet cannot be named {self.name!r}")
        types_supported = all(
            isinstance(field.dataType, _CELL_TYPES) for field in self.columns
        )
        if not types_supported or len(self.columns) > len(ascii_uppercase):
            raise InputError(f"a sheet cannot hold {self.columns.simpleString()}")

    @property
    def header_rows(self) -> int:
        return 1 if self.headers else 0

    @property
    def capacity(self) -> int:
        return self.max_rows - self.header_rows

    def sheet_no(self, row_no: Column) -> Column:
        return floor((row_no - 1) / self.capacity) + 1

    def sheet_name(self, sheet_no: Column) -> Column:
        return concat_ws(
            "_", lit(self.name), when(sheet_no > 1, sheet_no.cast("string"))
        )


def workbook_path(folder: Folder, name_column: str = "workbook") -> Column:
    """Return the workbook's path in ``folder``, percent-encoding unsafe file names."""
    workbook = col(name_column)
    needs_encoding = workbook.rlike(r"\A\.|[/\\:%\p{Cntrl}]")
    encoded = regexp_replace(url_encode(workbook), r"\A\.", "%2E")
    return concat(
        lit(f"{folder.uri}/"), when(needs_encoding, encoded).otherwise(workbook)
    )


def build_workbook_manifest(
    df: DataFrame, folder: str, layout: SheetLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``workbook`` with its path, sheet count and row count.

    ``keep`` lists extra columns to include, which must be constant within each workbook.
    """
    path = workbook_path(Folder(df.sparkSession, folder))
    return (
        df.groupBy("workbook", *keep)
        .agg(count("*").alias("row_count"))
        .withColumn("path", path)
        .withColumn("sheet_count", layout.sheet_no(col("row_count")).cast("int"))
    )


def write_workbooks(df: DataFrame, folder: str, layout: SheetLayout) -> None:
    """Write one file per ``workbook``. ``row_no`` must number each workbook's rows from 1.

    Each file appears under its final name only once complete, overwriting any existing file.
    """
    path = workbook_path(Folder(df.sparkSession, folder).create())
    # The collect is small: one name per writer task.
    workbook_names = [
        name for (name,) in df.where("row_no = 1").select("workbook").collect()
    ]
    if not workbook_names:
        return
    line_no = (col("row_no") - 1) % layout.capacity + layout.header_rows + 1
    segments_df = (
        df.withColumns({"sheet_no": layout.sheet_no(col("row_no")), "line_no": line_no})
        .withColumn("segment_no", floor(col("line_no") / _SEGMENT_ROWS))
        # Shuffle before serializing, since the XML is several times larger than the values.
        .repartition(*_SEGMENT_KEYS)
        .select(*_SEGMENT_KEYS, "line_no", _line_xml(layout).alias("xml"))
        .groupBy(*_SEGMENT_KEYS)
        .applyInArrow(_compress_segment, _SEGMENT_SCHEMA)
        .withColumns({"path": path, "sheet": layout.sheet_name(col("sheet_no"))})
    )
    partition_id = (array_position(lit(workbook_names), col("workbook")) - 1).cast(
        "int"
    )
    (
        segments_df.repartitionById(len(workbook_names), partition_id)
        .sortWithinPartitions("path", "sheet_no", "segment_no")
        .mapInArrow(_write_workbook_files, "path string")
        .write.format("noop")
        .mode("append")
        .save()
    )


def read_workbooks(manifest_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Read the workbooks listed in a manifest.

    Returns the manifest columns, ``sheet_no``, ``row_no`` and the layout columns. Each sheet's
    segments are split across tasks. An unreadable file fails the job.
    """
    num_stripes = ceil(least("row_count", lit(layout.capacity)) / _SEGMENT_ROWS)
    requests_df = (
        manifest_df.withColumn("sheet_no", explode(sequence(lit(1), "sheet_count")))
        .withColumn("stripe", explode(sequence(lit(0), num_stripes - 1)))
        .select(
            struct(*manifest_df.columns, "sheet_no", "stripe").alias("origin"),
            "path",
            layout.sheet_name(col("sheet_no")).alias("sheet"),
            "stripe",
            num_stripes.alias("stripes"),
        )
    )
    read_error = raise_error(concat_ws(": ", "origin.path", "problem"))
    is_data_row = when(col("problem").isNull(), col("row_no") > layout.header_rows)
    row_offset = (col("origin.sheet_no").cast("long") - 1) * layout.capacity
    return (
        sheets.read_sheets(requests_df)
        .where(is_data_row.otherwise(read_error))
        .select(
            *(f"origin.{name}" for name in (*manifest_df.columns, "sheet_no")),
            (row_offset + col("row_no") - layout.header_rows).alias("row_no"),
            *(_parse_cell(index, field) for index, field in enumerate(layout.columns)),
        )
    )


def _parse_cell(index: int, field: StructField) -> Column:
    cell = get("cells", index)
    if isinstance(field.dataType, DateType):
        return sheets.cell_date(cell).alias(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        millis = F.round(
            sheets.raw_cell_text(cell).cast("double") * _MILLIS_PER_DAY
        ).cast("long")
        return timestamp_add("MILLISECOND", millis, _excel_epoch()).alias(field.name)
    return sheets.raw_cell_text(cell).cast(field.dataType).alias(field.name)


def _line_xml(layout: SheetLayout) -> Column:
    """Serialize a row to XML, prepending the header to the first data row of each sheet."""
    values = [(col(field.name), field.dataType) for field in layout.columns]
    row_xml = _row_xml(col("line_no").cast("string"), values)
    if not layout.headers:
        return row_xml
    header_xml = _row_xml(
        lit("1"), [(lit(text), StringType()) for text in layout.headers]
    )
    return concat_ws("", when(col("line_no") == 2, header_xml), row_xml)


def _row_xml(line_no: Column, values: list[tuple[Column, DataType]]) -> Column:
    # Nulls propagate through ``concat``, so ``concat_ws`` omits cells with null values.
    cells = [
        concat(
            lit(f'<c r="{ascii_uppercase[index]}'),
            line_no,
            *_cell_xml(value, data_type),
        )
        for index, (value, data_type) in enumerate(values)
    ]
    return concat_ws("", lit('<row r="'), line_no, lit('">'), *cells, lit("</row>"))


def _cell_xml(value: Column, data_type: DataType) -> tuple[Column, ...]:
    if isinstance(data_type, StringType):
        # xml:space slows down reads, so set it only for leading or trailing whitespace.
        is_padded = trim(value, lit(" \t\r\n")) != value
        tag = when(is_padded, '<t xml:space="preserve">').otherwise("<t>")
        return (
            lit('" t="inlineStr"><is>'),
            tag,
            _escape_xml(value),
            lit("</t></is></c>"),
        )
    if isinstance(data_type, DateType):
        serial_date = datediff(value, lit(sheets.EXCEL_EPOCH).cast("date")).cast(
            "string"
        )
        return lit(f'" s="{xlsx.DATE_STYLE}"><v>'), serial_date, lit("</v></c>")
    if isinstance(data_type, TimestampNTZType):
        days = timestamp_diff("MILLISECOND", _excel_epoch(), value) / _MILLIS_PER_DAY
        return (
            lit(f'" s="{xlsx.DATE_TIME_STYLE}"><v>'),
            days.cast("string"),
            lit("</v></c>"),
        )
    return lit('"><v>'), value.cast("string"), lit("</v></c>")


def _excel_epoch() -> Column:
    return lit(sheets.EXCEL_EPOCH).cast("timestamp_ntz")


def _escape_xml(text: Column) -> Column:
    # _xHHHH_ is an OOXML escape sequence, so literal occurrences need their underscore escaped.
    escaped = regexp_replace(text, r"_(?=x\p{XDigit}{4})", "_x005F_")
    text = when(text.contains("_x"), escaped).otherwise(text)
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
    ):
        text = replace(text, lit(character), lit(entity))
    return text


def _compress_segment(lines: pa.Table) -> pa.Table:
    segment = xlsx.compress("".join(lines.sort_by("line_no")["xml"].to_pylist()))
    (keys,) = lines.select(_SEGMENT_KEYS).slice(0, 1).to_pylist()
    return pa.Table.from_pylist([keys | segment._asdict()])


def _write_workbook_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    for path, file_records in groupby(records, itemgetter("path")):
        sheet_segments = (
            (
                name,
                [
                    Segment(row["data"], row["crc"], row["size"])
                    for row in sheet_records
                ],
            )
            for name, sheet_records in groupby(file_records, itemgetter("sheet"))
        )
        with create_file(path) as stream:
            xlsx.write_xlsx(stream, sheet_segments)
        yield pa.record_batch({"path": [path]})
