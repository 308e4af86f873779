"""Read sales lines from a folder of till workbooks. An invalid workbook is rejected entirely."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.scratch import materialize
from tillbook.functions.cells import any_filled, has_headers, pick_cells, under_headers
from tillbook.functions.money import total
from tillbook.schemas import SALES_HEADERS, SHEET_LINES
from tillbook.sources.xlsx import sheet_rows

SALES_SHEET = "Sheet1"
ACCEPTED = "ok"
UNREADABLE = "unreadable"


@dataclass(frozen=True)
class WorkbookScan:
    """Result of scanning a set of sales workbooks.

    ``outcomes`` has one row per file: ``file_path``, ``status``, ``first_bad_row``, the parser's
    ``error``, and the ``line_count`` and ``net`` of its accepted lines. The status is the first
    match among ``unreadable``, ``missing_sheet``, ``missing_column``, ``bad_amount``,
    ``bad_date`` and ``ok``. ``lines`` has the sales lines from files with status ``ok``.
    """

    outcomes: DataFrame
    lines: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.outcomes.filter(F.col("status") != ACCEPTED)


def scan_sales_workbooks(
    files: DataFrame, sheet_name: str = SALES_SHEET
) -> WorkbookScan:
    """Parse each workbook in ``files`` once, validate it and cast its lines to the sales schema."""
    raw_rows = sheet_rows(
        files, lambda name: name == sheet_name, list(SALES_HEADERS.values())
    )
    rows = materialize(_cast_rows(raw_rows))
    outcomes = materialize(_summarize_file_outcomes(rows))
    rejected_files = outcomes.filter(F.col("status") != ACCEPTED).select(
        F.col("file_path").alias("source_file")
    )
    lines = rows.filter("is_line").select(*SHEET_LINES.names)
    return WorkbookScan(
        outcomes, lookup_join(lines, rejected_files, ["source_file"], "anti")
    )


def _cast_rows(rows: DataFrame) -> DataFrame:
    rows, cells = pick_cells(rows, under_headers(SALES_HEADERS))
    return rows.select(
        F.col("file_path").alias("source_file"),
        (F.col("row_no") - 1).alias("line_no"),
        cells["site"].text().alias("site"),
        cells["end_date"].moment().alias("end_date"),
        cells["item_name"].text().alias("item_name"),
        cells["amount"].money().alias("amount"),
        cells["end_date"].is_filled().alias("has_end_date"),
        cells["amount"].is_filled().alias("has_amount"),
        ((F.col("row_no") > 1) & any_filled(cells.values())).alias("is_line"),
        has_headers(SALES_HEADERS.values()).alias("has_headers"),
        "error",
    )


def _summarize_file_outcomes(rows: DataFrame) -> DataFrame:
    is_line = F.col("is_line")

    def find_first_malformed_row(column: str):
        is_malformed = is_line & F.col(f"has_{column}") & F.col(column).isNull()
        return F.min(F.when(is_malformed, F.col("line_no") + 1))

    bad_amount_row = find_first_malformed_row("amount")
    bad_date_row = find_first_malformed_row("end_date")
    status = (
        F.when(F.max("error").isNotNull(), UNREADABLE)
        .when(F.count("line_no") == 0, "missing_sheet")
        .when(~F.bool_or("has_headers"), "missing_column")
        .when(bad_amount_row.isNotNull(), "bad_amount")
        .when(bad_date_row.isNotNull(), "bad_date")
        .otherwise(ACCEPTED)
    )
    is_accepted = status == ACCEPTED
    first_bad_row = F.when(status == "bad_amount", bad_amount_row).when(
        status == "bad_date", bad_date_row
    )
    return rows.groupBy(F.col("source_file").alias("file_path")).agg(
        status.alias("status"),
        first_bad_row.alias("first_bad_row"),
        F.max("error").alias("error"),
        F.when(is_accepted, F.count_if(is_line)).otherwise(0).alias("line_count"),
        F.when(is_accepted, total("amount", where=is_line)).otherwise(0).alias("net"),
    )
