"""Read worksheets into a DataFrame of raw rows and convert their cells to typed columns."""

import io
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_format,
    lit,
    substr,
    substring,
    when,
)
from pyspark.sql.types import StructType

from shelfwatch.functions.dates import CELL_DATE
from shelfwatch.session import get_shuffle_partitions
from shelfwatch.sources import xlsx
from shelfwatch.storage.task_files import open_file

NOT_WORKBOOK = "not_workbook"
NO_SHEET = "no_sheet"

# Sentinel ``row_no`` for the file-level metadata record.
FILE_RECORD = 0

# Epoch for Excel serial dates.
EXCEL_EPOCH = "1899-12-30"

# Sentinel column index for a missing header.
ABSENT = -1

_RECORD_SCHEMA = (
    "problem string, error string, places array<int>, header array<string>, row_no long, "
    "cells array<string>"
)
_CELLS_TYPE = pa.list_(pa.string())
_SHEET_METADATA_TYPE = pa.struct(
    {
        "problem": pa.string(),
        "error": pa.string(),
        "places": pa.list_(pa.int32()),
        "header": _CELLS_TYPE,
    }
)
_ROW_TYPE = pa.struct({"row_no": pa.int64(), "cells": _CELLS_TYPE})
_FILE_ROW = pa.array([(FILE_RECORD, None)], _ROW_TYPE)
_BATCH_ROWS = 5_000
_MAX_ERROR_CHARS = 500
_PLAIN_DECIMAL = r"\A[+-]?(\d++\.?\d*+|\.\d++)\z"

# Serial dates of 1900-03-01 and 10000-01-01. Excel incorrectly treats 1900 as a leap year.
_AFTER_FALSE_LEAP_DAY = 61
_END_OF_DATES = 2_958_466
_DAYS_FROM_1900_TO_1904 = 1_462


def read_sheets(requests_df: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Parse one sheet per request, in parallel across the cluster.

    Each request has a ``sheet`` name, the file's ``content`` or ``path``, and a pass-through
    ``origin`` of any type. Optional ``stripe`` and ``stripes`` columns select a subset of the rows,
    so that multiple tasks can read a sheet written by this library.

    Each request produces one file-level record plus one record per non-empty row. If the sheet
    cannot be fully parsed, only the file-level record is emitted, with a ``problem`` and the
    parser's ``error``. Storage I/O errors fail the job.

    All records include ``origin`` and ``places``, which holds the index of the first exact match in
    row 1 for each of ``headers``, or ``ABSENT``. Row 1 itself is stored in the file-level record's
    ``header``, and is repeated on the row records only if one of ``headers`` is missing.
    """
    schema = StructType(
        [requests_df.schema["origin"], *StructType.fromDDL(_RECORD_SCHEMA)]
    )
    # Parsing costs far more than shuffling the files, so repartition to balance the load.
    repartitioned_df = requests_df.repartition(
        get_shuffle_partitions(requests_df.sparkSession)
    )
    return repartitioned_df.mapInArrow(partial(_parse_request_batches, headers), schema)


def _parse_request_batches(
    headers: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Buffer across files: returning a batch to Spark costs about as much as parsing a small file.
    expected_headers = [xlsx.TEXT + text for text in headers]
    for batch in batches:
        requests = enumerate(batch.drop_columns("origin").to_pylist())
        chunks = (
            (index, *chunk)
            for index, request in requests
            for chunk in _iter_record_chunks(request, expected_headers)
        )
        buffer, row_count = [], 0
        for chunk in chunks:
            buffer.append(chunk)
            row_count += len(chunk[-1])
            if row_count >= _BATCH_ROWS:
                yield _build_record_batch(batch["origin"], buffer)
                buffer, row_count = [], 0
        if buffer:
            yield _build_record_batch(batch["origin"], buffer)


def _iter_record_chunks(
    request: dict, expected_headers: xlsx.Cells
) -> Iterator[tuple[tuple, pa.StructArray]]:
    """Yield (metadata, rows) chunks for a request; metadata matches ``_SHEET_METADATA_TYPE``."""
    problem, error, header, row_arrays = _parse_sheet(request)
    if problem:
        yield (problem, error, None, None), _FILE_ROW
        return
    header_indexes = [
        header.index(cell) if cell in header else ABSENT for cell in expected_headers
    ]
    yield (None, None, header_indexes, header), _FILE_ROW
    for rows in row_arrays:
        yield (
            None,
            None,
            header_indexes,
            header if ABSENT in header_indexes else None,
        ), rows


def _build_record_batch(
    origins: pa.Array, chunks: list[tuple[int, tuple, pa.StructArray]]
) -> pa.RecordBatch:
    request_indexes, metadata, row_arrays = zip(*chunks)
    row_to_chunk = np.repeat(np.arange(len(chunks)), [len(rows) for rows in row_arrays])
    columns = [
        origins.take(np.take(request_indexes, row_to_chunk)),
        *pa.array(metadata, _SHEET_METADATA_TYPE).take(row_to_chunk).flatten(),
        *pa.concat_arrays(row_arrays).flatten(),
    ]
    return pa.record_batch(
        columns,
        ["origin", *(field.name for field in (*_SHEET_METADATA_TYPE, *_ROW_TYPE))],
    )


def _parse_sheet(
    request: dict,
) -> tuple[str | None, str | None, xlsx.Cells, list[pa.StructArray]]:
    """Parse all requested rows before returning any; xlsx caps a sheet at about a million rows."""
    header: xlsx.Cells = []

    def iter_records() -> Iterator[tuple[int, xlsx.Cells]]:
        with _open_workbook(request) as file:
            stripe_args = request.get("stripe", 0), request.get("stripes", 1)
            for row_no, cells in xlsx.iter_sheet_rows(
                file, request["sheet"], *stripe_args
            ):
                if row_no == 1:
                    header[:] = cells
                yield row_no, cells

    try:
        return (
            None,
            None,
            header,
            [
                pa.array(rows, _ROW_TYPE)
                for rows in batched(iter_records(), _BATCH_ROWS)
            ],
        )
    except xlsx.SheetNotFound:
        return NO_SHEET, None, [], []
    except xlsx.CORRUPT_FILE_ERRORS as error:
        return NOT_WORKBOOK, ascii(error)[:_MAX_ERROR_CHARS], [], []


def _open_workbook(request: dict) -> BinaryIO:
    if "content" in request:
        return io.BytesIO(request["content"])
    if request.get("stripes", 1) > 1:
        return open_file(request["path"])
    # Read into memory so that seeking to a corrupt offset is not mistaken for a storage failure.
    with open_file(request["path"]) as file:
        return io.BytesIO(file.read())


def cell_date(cell: Column) -> Column:
    """Convert a date cell to a date, returning null for other cell types."""
    cell_type, raw_value = _split(cell)
    number = raw_value.try_cast("double")
    serial_date = (
        when(cell_type == xlsx.DATE_1904, number + _DAYS_FROM_1900_TO_1904)
        .when(
            (cell_type == xlsx.DATE_1900) & (number < _AFTER_FALSE_LEAP_DAY), number + 1
        )
        .when(cell_type == xlsx.DATE_1900, number)
    )
    date_from_serial = date_add(lit(EXCEL_EPOCH).cast("date"), serial_date.cast("int"))
    return when(cell_type == xlsx.DATE_ISO, raw_value.try_cast("date")).when(
        (serial_date >= 1) & (serial_date < _END_OF_DATES), date_from_serial
    )


def cell_text(cell: Column) -> Column:
    """Format a cell as a string: integers as plain digits, dates month first, others unchanged."""
    cell_type, raw_value = _split(cell)
    is_integer = raw_value.try_cast("double") % 1 == 0
    return when(cell_type == xlsx.TEXT, raw_value).otherwise(
        coalesce(
            date_format(cell_date(cell), CELL_DATE),
            when(is_integer, raw_value.try_cast("decimal(38, 0)").cast("string")),
            raw_value,
        )
    )


def cell_number(cell: Column) -> Column:
    """Parse a cell as a finite number. Text must be a plain decimal, so '$5' returns null."""
    cell_type, raw_value = _split(cell)
    number = raw_value.try_cast("double")
    is_number = (cell_type != xlsx.TEXT) | raw_value.rlike(_PLAIN_DECIMAL)
    return when(is_number & (F.abs(number) < float("inf")), number)


def raw_cell_text(cell: Column) -> Column:
    """Return a cell's raw value without its type prefix."""
    return substr(cell, lit(2))


def _split(cell: Column) -> tuple[Column, Column]:
    return substring(cell, 1, 1), raw_cell_text(cell)
