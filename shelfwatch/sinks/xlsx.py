"""Assemble xlsx files from serialized rows on the executors."""

import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from xml.sax.saxutils import quoteattr

from shelfwatch.storage.archives import Segment, write_archive

# Indexes of the month-first date and datetime cell styles in ``_STYLES``.
DATE_STYLE, DATE_TIME_STYLE = 1, 2

_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_STYLES = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}">'
    '<numFmts count="2"><numFmt numFmtId="164" formatCode="mm-dd-yyyy"/>'
    '<numFmt numFmtId="165" formatCode="mm-dd-yyyy hh:mm:ss"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164" applyNumberFormat="1"/>'
    '<xf numFmtId="165" applyNumberFormat="1"/></cellXfs>'
    '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>'
    "</styleSheet>"
)
_SHEET_START = (
    f'{_PROLOG}<worksheet xmlns="{_SPREADSHEET_NS}">'
    '<sheetFormatPr defaultColWidth="16" defaultRowHeight="15"/><sheetData>'
)
_SHEET_END = "</sheetData></worksheet>"
_ILLEGAL_XML_CHARS = re.compile(
    rf"[\x00-\x08\x0b\x0c\x0e-\x1f{chr(0xFFFE)}{chr(0xFFFF)}]"
)


def compress(xml: str, last: bool = False) -> Segment:
    xml_bytes = _ILLEGAL_XML_CHARS.sub(
        lambda match: f"_x{ord(match[0]):04X}_", xml
    ).encode()
    return Segment.of(xml_bytes, last)


def write_xlsx(stream: BinaryIO, sheets: Iterable[tuple[str, list[Segment]]]) -> None:
    """Write a workbook from (sheet name, row segments) pairs, one sheet at a time."""

    def iter_parts() -> Iterator[tuple[str, list[Segment]]]:
        sheet_names = []
        for name, segments in sheets:
            sheet_names.append(name)
            sheet_segments = [
                compress(_SHEET_START),
                *segments,
                compress(_SHEET_END, last=True),
            ]
            yield f"xl/worksheets/sheet{len(sheet_names)}.xml", sheet_segments
        for part, xml in _build_metadata_parts(sheet_names).items():
            yield part, [compress(_PROLOG + xml, last=True)]

    write_archive(stream, iter_parts())


def _build_metadata_parts(sheet_names: list[str]) -> dict[str, str]:
    """Return the content types, relationships, workbook and styles XML, keyed by part name."""

    def build_relationships(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{entries}</Relationships>'

    def build_override(part_type: str, part: str) -> str:
        content_type = (
            f"{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.{part_type}+xml"
        )
        return f'<Override PartName="/xl/{part}" ContentType="{content_type}"/>'

    sheet_parts = [
        f"worksheets/sheet{sheet_no}.xml" for sheet_no, _ in enumerate(sheet_names, 1)
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_no}" r:id="rId{sheet_no}"/>'
        for sheet_no, name in enumerate(sheet_names, 1)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
            f"{build_override('sheet.main', 'workbook.xml')}{build_override('styles', 'styles.xml')}"
            f"{''.join(build_override('worksheet', part) for part in sheet_parts)}</Types>"
        ),
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(
            *(("worksheet", part) for part in sheet_parts), ("styles", "styles.xml")
        ),
        "xl/styles.xml": _STYLES,
    }
