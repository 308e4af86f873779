"""Minimal XLSX writer and reader for tests."""

import io
import re
import zipfile
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

SALES_HEADER = ["Site", "End Date", "(Item) Name", "Amount"]


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its type attribute and inner XML."""

    kind: str
    xml: str


def build_workbook(
    sheets: dict[str, list[list]], *, inline=False, date1904=False
) -> bytes:
    """Build an XLSX workbook from rows of strings, numbers, datetimes, ``RawCell`` and None."""
    shared_strings: list[str] = []

    def encode_cell(value) -> RawCell:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, datetime):
            value = (value - _epoch(date1904)) / timedelta(days=1)
        if not isinstance(value, str):
            return RawCell("n", f"<v>{value}</v>")
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline:
            return RawCell("inlineStr", f"<is>{text}</is>")
        shared_strings.append(f"<si>{text}</si>")
        return RawCell("s", f"<v>{len(shared_strings) - 1}</v>")

    def render_row(row_no: int, values: list) -> str:
        encoded = [
            (chr(65 + i), encode_cell(v)) for i, v in enumerate(values) if v is not None
        ]
        cells = [
            f'<c r="{column}{row_no}" t="{raw.kind}">{raw.xml}</c>'
            for column, raw in encoded
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    def render_relationships(targets: list[tuple[str, str]]) -> str:
        elements = [
            f'<Relationship Id="id{i}" Type="{DOCUMENT_RELS_NS}/{kind}" Target="{target}"/>'
            for i, (kind, target) in enumerate(targets)
        ]
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'

    # Number the parts in reverse to simulate a workbook whose sheets were reordered.
    paths = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    parts = {}
    for path, grid in zip(paths, sheets.values()):
        body = "".join(
            render_row(row_no, values) for row_no, values in enumerate(grid, 1)
        )
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
    entries = "".join(
        f'<sheet name={quoteattr(n)} r:id="id{i}"/>' for i, n in enumerate(sheets)
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><workbookPr date1904="{int(date1904)}"/>'
        f"<sheets>{entries}</sheets></workbook>"
    )
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )
    parts["_rels/.rels"] = render_relationships([("officeDocument", "xl/workbook.xml")])
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(
        [("worksheet", path) for path in paths]
        + [("sharedStrings", "/xl/sharedStrings.xml")]
    )
    return zip_parts(parts)


def build_sales_workbook(*lines: list, **options) -> bytes:
    return build_workbook({"Sheet1": [SALES_HEADER, *lines]}, **options)


def zip_parts(parts: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, part in parts.items():
            archive.writestr(name, part)
    return buffer.getvalue()


def unzip_parts(content: bytes) -> dict[str, bytes]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return {name: archive.read(name) for name in archive.namelist()}


@dataclass(frozen=True)
class ParsedWorkbook:
    """Headers and data rows per sheet. Rows are header-to-value dicts, keyed by row number."""

    headers: dict[str, list]
    records: dict[str, dict[int, dict]]
    date1904: bool

    def moment(self, serial_date: Decimal | None) -> datetime | None:
        if serial_date is None:
            return None
        return _epoch(self.date1904) + timedelta(seconds=round(serial_date * 86_400))


def read_workbook(content: bytes) -> ParsedWorkbook | None:
    """Parse a workbook (text as ``str``, numbers as ``Decimal``); return None for an invalid ZIP."""
    try:
        parts = {
            name: minidom.parseString(xml) for name, xml in unzip_parts(content).items()
        }
    except zipfile.BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        return parts[part].getElementsByTagName(tag) if part in parts else []

    def get_text(element, tag: str) -> str:
        return "".join(
            n.data for t in element.getElementsByTagName(tag) for n in t.childNodes
        )

    def parse_cell(cell):
        kind = cell.getAttribute("t") or "n"
        raw_value = get_text(cell, "v") or get_text(cell, "t")
        if raw_value and kind in ("n", "s"):
            return (
                Decimal(raw_value)
                if kind == "n"
                else shared_strings[int(raw_value)] or None
            )
        return raw_value or None

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target") for rel in rels
    }
    headers, records = {}, {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        grid: dict[int, dict] = {}
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            column, row_no = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            grid.setdefault(int(row_no), {})[column] = parse_cell(cell)
        columns = {
            header: column for column, header in reversed(grid.pop(1, {}).items())
        }
        name = sheet.getAttribute("name")
        headers[name] = list(columns)
        records[name] = {
            n: {h: row.get(c) for h, c in columns.items()} for n, row in grid.items()
        }
    (properties,) = find_elements("xl/workbook.xml", "workbookPr")
    return ParsedWorkbook(headers, records, properties.getAttribute("date1904") == "1")


def _epoch(date1904: bool) -> datetime:
    return datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
