"""Test data builders. All items, stores and addresses are synthetic."""

import base64
import io
import json
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwatch import schemas

TABLES = {
    "feed": ("vendor_feed", schemas.VENDOR_FEED),
    "history": ("item_history", schemas.ITEM_HISTORY),
    "catalog": ("item_catalog", schemas.ITEM_CATALOG),
    "messages": ("mail_messages", schemas.MAIL_MESSAGES),
    "attachments": ("mail_attachments", schemas.MAIL_ATTACHMENTS),
    "workbook_files": ("workbook_files", schemas.WORKBOOK_FILES),
    "stores": ("stores", schemas.STORES),
    "routing_configs": ("routing_configs", schemas.ROUTING_CONFIGS),
}

# Valid file names that Spark's built-in file sources would skip, fail on or misinterpret.
EDGE_CASE_FILE_NAMES = [
    "_a.xlsx",
    ".b.xlsx",
    "10:30.xlsx",
    ".c.crc",
    "d.gz",
    "100%20 é+[1] *.XLSX",
]

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Cell styles: 1 is a built-in date, 2 a custom date, 3 a price, 4 a number with a quoted unit.
STYLES = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
    <numFmt numFmtId="164" formatCode="mm\\-dd\\-yyyy"/>
    <numFmt numFmtId="165" formatCode='0 "days";[Red]0'/></numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="4"/>
    <xf numFmtId="165"/></cellXfs></styleSheet>"""


def january(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute)


def write_rows(path: Path, schema, rows) -> None:
    """Write dicts or tuples as a Parquet file."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **rows) -> str:
    assert rows.keys() <= TABLES.keys()
    for name, (table, schema) in TABLES.items():
        write_rows(data_dir / f"{table}.parquet", schema, rows.get(name, []))
    return str(data_dir)


def feed_row(
    item_number, source_row=2, source_file="a.xlsx", received_at=january(26), **values
):
    return dict(
        item_number=item_number,
        source_file=source_file,
        source_row=source_row,
        received_at=received_at,
        **values,
    )


def make_feed_rows(*rows: dict) -> list[dict]:
    """Assign sequential ``source_row`` numbers to one file's feed rows, starting at 2."""
    return [{**row, "source_row": row_number} for row_number, row in enumerate(rows, 2)]


def store(name, *prefixes, enabled=True, mail_to="buyer@example.com", mail_cc=None):
    routes = [{"vendor_label": "Any", "prefix": prefix} for prefix in prefixes]
    return dict(
        store_name=name,
        enabled=enabled,
        routes=routes,
        mail_to=mail_to,
        mail_cc=mail_cc,
    )


def make_store_config(name, *prefixes, process=True):
    return {
        "name": name,
        "process": process,
        "vendorname4plprefix": [
            {f"Vendor {i}": prefix} for i, prefix in enumerate(prefixes)
        ],
        "distributionList": {
            "to": "buyer@example.com",
            "from_replyTo": "reports@example.com",
        },
    }


def config(*stores: dict) -> str:
    return json.dumps({"stores": stores}, indent=2)


def encode(content: bytes) -> str:
    return base64.urlsafe_b64encode(content).decode()


def make_mailbox(*emails) -> dict[str, list]:
    """Build the mail tables from ``(message_id, received_at, subject, {filename: data})``."""
    messages, attachments = [], []
    for message_id, received_at, subject, files in emails:
        parts = [{"filename": "", "attachment_id": None}]
        for i, (filename, data) in enumerate(files.items()):
            parts.append({"filename": filename, "attachment_id": f"a{i}"})
            payload = encode(data) if isinstance(data, bytes) else data
            attachments.append((message_id, f"a{i}", payload))
        messages.append((message_id, received_at, subject, parts))
    return {"messages": messages, "attachments": attachments}


def row_xml(row_number: int, *values) -> str:
    """Build row XML without cell references. Strings starting with '<c' are used as raw XML."""

    def cell_xml(value) -> str:
        if value is None:
            return "<c/>"
        if not isinstance(value, str):
            return f"<c><v>{value}</v></c>"
        inline_xml = (
            f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        )
        return value if value.startswith("<c") else inline_xml

    return f'<row r="{row_number}">{"".join(map(cell_xml, values))}</row>'


def make_raw_workbook(
    sheets: dict[str, str], shared: str = "", properties: str = ""
) -> bytes:
    """Build a workbook from each sheet's row XML, without using the library's own writer."""

    def build_relationships(targets: dict[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="link{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (target, rel_type) in enumerate(targets.items())
        )
        return f"<Relationships>{entries}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="link{i}"/>' for i, name in enumerate(sheets)
    )
    targets = {f"/xl/pages/page{i}.xml": "worksheet" for i in range(len(sheets))}
    parts = {
        "_rels/.rels": build_relationships({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}'
            f"<sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(
            targets | {"styles.xml": "styles", "strings.xml": "sharedStrings"}
        ),
        "xl/styles.xml": STYLES,
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared}</sst>',
    }
    for target, rows in zip(targets, sheets.values()):
        parts[target[1:]] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
    return zip_parts(parts)


def zip_parts(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook(*rows, headers=schemas.FEED_HEADERS, **kwargs) -> bytes:
    """Build a vendor workbook with a header row followed by ``rows``."""
    xml = "".join(
        row_xml(row_number, *row) for row_number, row in enumerate([headers, *rows], 1)
    )
    return make_raw_workbook({"Vendor_data": xml}, **kwargs)
