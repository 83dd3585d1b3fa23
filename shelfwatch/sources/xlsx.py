"""Parse a single xlsx sheet into raw cells on an executor.

This module covers only what Spark has no built-in function for. Header matching, type conversion
and file validation are done downstream with column expressions.

Each cell is encoded as a one-letter type prefix plus its raw value. Empty and error cells are None.
"""

import io
import posixpath
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZIP_DEFLATED, ZIP_STORED, BadZipFile, ZipFile

from shelfwatch.storage.archives import read_stripe

# Cell type prefixes. Most dates are date-formatted serial numbers in the 1900 or 1904 date system.
TEXT = "t"
NUMBER = "n"
DATE_1900 = "d"
DATE_1904 = "m"
DATE_ISO = "i"

# Exceptions that parsing a corrupt, encrypted or non-xlsx file can raise.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    EOFError,
    ElementTree.ParseError,
    LookupError,
    OverflowError,
    RuntimeError,
    ValueError,
    struct.error,
    zlib.error,
)

# IDs of the built-in date and datetime number formats.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_CHUNK_BYTES = 1 << 16

Cells = list[str | None]


class SheetNotFound(Exception):
    """Raised when a valid workbook does not contain the requested sheet."""


def iter_sheet_rows(
    file: BinaryIO, sheet_name: str, stripe: int = 0, num_stripes: int = 1
) -> Iterator[tuple[int, Cells]]:
    """Yield (row number, cells) for each non-empty row, optionally limited to one stripe."""
    with ZipFile(file) as archive:
        if {part.compress_type for part in archive.infolist()} - {
            ZIP_STORED,
            ZIP_DEFLATED,
        }:
            raise ValueError("compressed in a way that workbooks are not")
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        if not workbook.tag.endswith("workbook"):
            raise ValueError("another kind of document")
        ns = workbook.tag.removesuffix("workbook")
        rels = _read_relationships(archive, workbook_part)
        sheets = {
            sheet.get("name"): sheet.attrib for sheet in workbook.iter(f"{ns}sheet")
        }
        if sheet_name not in sheets:
            raise SheetNotFound(sheet_name)
        (rel_id,) = (
            value for key, value in sheets[sheet_name].items() if key.endswith("}id")
        )

        string_elements = _iter_child_elements(
            _iter_part_chunks(archive, rels.get("sharedStrings")), f"{ns}sst"
        )
        shared_strings = [_parse_rich_text(element, ns) for element in string_elements]
        date_styles = _read_date_styles(archive, rels.get("styles"), workbook)
        chunks = _iter_part_chunks(archive, rels[rel_id])
        if num_stripes > 1:
            segments = read_stripe(
                file, archive.getinfo(rels[rel_id]), stripe, num_stripes
            )
            chunks = (
                chunk
                for segment in segments
                for chunk in _iter_stream_chunks(io.BytesIO(segment))
            )
        # A module-level cache is pickled by reference, so executors would have to import this package.
        get_column_number = lru_cache(maxsize=1 << 15)(_column_number)
        row_no = 0
        for row in _iter_child_elements(chunks, f"*/{ns}sheetData"):
            row_no = int(row.get("r") or row_no + 1)
            if cells := _parse_cells(
                row, ns, shared_strings, date_styles, get_column_number
            ):
                yield row_no, cells


def _parse_cells(
    row: Element,
    ns: str,
    shared_strings: Cells,
    date_styles: dict[str, str],
    get_column_number: Callable[[str], int],
) -> Cells:
    cells: Cells = []
    column_no = 0
    value_tag = f"{ns}v"
    inline_tag = f"{ns}is"
    for cell in row:
        address = cell.get("r")
        column_no = get_column_number(address[:3]) if address else column_no + 1
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            value = _parse_rich_text(cell.find(inline_tag), ns)
        elif not raw_value or cell_type == "e":
            value = None
        elif cell_type == "s":
            value = shared_strings[int(raw_value)]
        elif cell_type == "n":
            value = date_styles.get(cell.get("s", "0"), NUMBER) + raw_value
        elif cell_type == "b":
            value = TEXT + ("TRUE" if raw_value == "1" else "FALSE")
        else:
            value = (DATE_ISO if cell_type == "d" else TEXT) + raw_value
        if value:
            cells += [None] * (column_no - len(cells))
            cells[column_no - 1] = value
    return cells


def _column_number(address_start: str) -> int:
    number = 0
    for letter in address_start.rstrip("0123456789"):
        number = number * 26 + ord(letter) % 32
    return number


def _parse_rich_text(element: Element | None, ns: str) -> str | None:
    """Concatenate a string's rich text runs, skipping phonetic hints."""
    if element is None:
        return None
    text = element.findtext(f"{ns}t") or "".join(
        run.findtext(f"{ns}t", "") for run in element.findall(f"{ns}r")
    )
    if "_x" in text:
        text = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return TEXT + text if text else None


def _read_date_styles(
    archive: ZipFile, styles_part: str | None, workbook: Element
) -> dict[str, str]:
    """Map the index of each date-formatted cell style to ``DATE_1900`` or ``DATE_1904``."""
    if styles_part is None:
        return {}
    styles = ElementTree.fromstring(archive.read(styles_part))
    is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", num_fmt.get("formatCode", ""))
        is_date_format[num_fmt.get("numFmtId")] = bool(
            re.search("[dy]|mmm", code, re.IGNORECASE)
        )
    uses_1904_epoch = any(
        element.get("date1904") in ("1", "true") for element in workbook
    )
    return {
        str(index): DATE_1904 if uses_1904_epoch else DATE_1900
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date_format.get(style.get("numFmtId"))
    }


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both ID and the type URI's last segment."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _iter_part_chunks(archive: ZipFile, part: str | None) -> Iterator[bytes]:
    if part is not None:
        with archive.open(part) as stream:
            yield from _iter_stream_chunks(stream)


def _iter_stream_chunks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(lambda: stream.read(_CHUNK_BYTES), b"")


def _iter_child_elements(
    chunks: Iterable[bytes], parent_path: str
) -> Iterator[Element]:
    """Yield the children of ``parent_path`` incrementally, without keeping the tree in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    for chunk in chunks:
        parser.feed(chunk)
        for parent in document.findall(parent_path):
            yield from parent[:-1]
            del parent[:-1]
    if len(document):
        parser.close()
    yield from document.findall(f"{parent_path}/*")
