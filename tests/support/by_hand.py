"""Pure Python reference implementations of the file readers, parsing one file at a time."""

import csv
import io
import re
from datetime import datetime
from decimal import Decimal

from pyarrow import parquet

from tests.support.workbooks import SALES_HEADER, read_workbook
from tillbook.schemas import UPLOAD_HEADERS


def read_archived_files(data_dir, name: str) -> dict[str, bytes]:
    table = parquet.read_table(f"{data_dir}/{name}.parquet").to_pydict()
    return dict(zip(table["file_path"], table["file_bytes"]))


def parse_sales_workbooks(data_dir) -> tuple[list[tuple], list[tuple]]:
    """Return each sales workbook's parse status and the sales lines from the valid ones."""
    statuses, lines = [], []
    for name, content in read_archived_files(data_dir, "drop_files").items():
        if re.fullmatch(r"(?!~\$)[^/]*-2017\.xlsx", name) and "Sales Entry" not in name:
            status, bad_row, parsed_lines = _parse_sales_workbook(content)
            statuses.append((name, status, bad_row))
            lines += [(name, *line) for line in parsed_lines]
    return statuses, lines


def _parse_sales_workbook(content: bytes) -> tuple[str, int | None, list[tuple]]:
    workbook = read_workbook(content)
    if workbook is None:
        return "unreadable", None, []
    if "Sheet1" not in workbook.records:
        return "missing_sheet", None, []
    if not set(SALES_HEADER) <= set(workbook.headers["Sheet1"]):
        return "missing_column", None, []
    records = _filled(workbook.records["Sheet1"], SALES_HEADER)
    for status, col_idx in (("bad_amount", 3), ("bad_date", 1)):
        if bad_rows := [
            row_no for row_no, values in records if isinstance(values[col_idx], str)
        ]:
            return status, min(bad_rows), []
    lines = [
        (
            row_no - 1,
            _to_text(site),
            workbook.moment(day),
            _to_text(item),
            _to_money(amount),
        )
        for row_no, (site, day, item, amount) in records
    ]
    return "ok", None, lines


def mapping_entries(name: str, content: bytes) -> list[tuple]:
    workbook, entries = read_workbook(content), []
    layouts = [
        ("item", "Base", ["(Item) Name", "GL Account #", "PWC"], ()),
        ("site", "Site", ["Site", "Site_ID"], (None,)),
    ]
    for map_name, sheet, headers, padding in layouts:
        if workbook and set(headers) <= set(workbook.headers.get(sheet, [])):
            entries += [
                (name, map_name, row_no - 1, *map(_to_text, values), *padding)
                for row_no, values in _filled(workbook.records[sheet], headers)
            ]
    return entries


def month_rows(name: str, content: bytes) -> list[tuple]:
    workbook = read_workbook(content)
    parsed_rows = [
        (
            sheet,
            *map(_to_text, v[:3]),
            v[3],
            *map(_to_text, v[4:7]),
            *map(_to_money, v[7:9]),
            v[9],
        )
        for sheet, records in (workbook.records.items() if workbook else [])
        if sheet != "Summary"
        for _, v in _filled(records, UPLOAD_HEADERS.values())
    ]
    return [(name, position, *row) for position, row in enumerate(parsed_rows, 1)]


def parse_csv_lines(name: str, content: bytes) -> list[tuple]:
    null_fields = (None,) * 4
    try:
        reader = csv.reader(
            io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
        )
        header, *records = [record for record in reader if record]
        col_indices = [header.index(column) for column in SALES_HEADER]
    except (csv.Error, ValueError):
        return [(name, 0, *null_fields, "bad_file")]

    def parse_record(record: list[str]) -> tuple:
        if len(record) != len(header):
            return *null_fields, "field_count"
        site, day, item, amount = [record[col_idx] or None for col_idx in col_indices]
        if amount and not re.fullmatch(r"-?\d{1,14}(\.\d{1,4})?", amount, re.ASCII):
            return *null_fields, "bad_amount"
        try:
            timestamp = day and datetime.strptime(day, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            timestamp = None
        if day and str(timestamp) != day:
            return *null_fields, "bad_date"
        return site, timestamp, item, amount and Decimal(amount), None

    return [
        (name, line_no, *parse_record(record))
        for line_no, record in enumerate(records, 1)
    ]


def _filled(records: dict[int, dict], headers) -> list[tuple[int, list]]:
    selected = [
        (row_no, [row[header] for header in headers]) for row_no, row in records.items()
    ]
    return [
        (row_no, values)
        for row_no, values in selected
        if any(v is not None for v in values)
    ]


def _to_text(value):
    return str(int(value)) if isinstance(value, Decimal) else value


def _to_money(value):
    return None if value is None else value.quantize(Decimal("0.0001"))
