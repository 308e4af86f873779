"""Reparse rejected sales workbooks with lenient rules, for review by a bookkeeper.

Only unambiguous cell values are recovered. Unparseable values (``see note``, ``12/32/17``) stay
null, and a suggestion inferred from the other lines is returned in a separate column.
"""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.scratch import materialize
from tillbook.functions.cells import any_filled, pick_cells
from tillbook.functions.typed_text import parse_amount, parse_moment
from tillbook.schemas import MONEY, SALES_HEADERS, SHEET_LINES
from tillbook.sources.sales_workbooks import SALES_SHEET, UNREADABLE
from tillbook.sources.xlsx import sheet_rows

# Header aliases used in point-of-sale exports, in priority order, as lowercase letters only.
HEADER_ALIASES = {
    "site": ("site", "sitename", "location", "store", "branch"),
    "end_date": ("enddate", "businessdate", "saledate", "date"),
    "item_name": ("itemname", "item", "product", "description", "name"),
    "amount": ("amount", "netamount", "total", "value"),
}


def repair_workbooks(
    files_df: DataFrame, rejected_df: DataFrame, sheet: str = SALES_SHEET
) -> DataFrame:
    """Recover sales lines from the workbooks in ``files_df`` that are listed in ``rejected_df``.

    Each line includes its file's ``status`` and the ``repairs`` applied. Lines with an unresolved
    value have a ``problem`` and, where possible, a ``suggested_amount`` (which balances the day) or
    a ``suggested_end_date`` (from adjacent lines). If a header is missing or ambiguous, a value is
    used only if the candidate columns do not conflict. A file with no recognisable table yields a
    single line 0 with the problem ``not_recovered``, so every rejected file appears in the output.
    """
    statuses_df = materialize(rejected_df.select("file_path", "status"))
    readable_df = statuses_df.filter(F.col("status") != UNREADABLE)
    candidate_files_df = lookup_join(
        files_df, readable_df, ["file_path"], "semi", spread_by=["file_path"]
    )
    rows_df = sheet_rows(candidate_files_df, lambda name: True).filter(
        F.col("row_no") > 0
    )
    rows_df = materialize(rows_df.drop("missing_headers", "error"))

    tables_df = _find_tables(rows_df, sheet)
    table_rows_df = lookup_join(
        rows_df, tables_df, ["file_path", "sheet_no"], "inner", spread_by=["row_no"]
    )
    lines_df = _parse_lines(table_rows_df.filter(F.col("row_no") > F.col("header_row")))
    lines_df = _suggest_amounts(_suggest_dates(lines_df))

    statuses_df = statuses_df.withColumnRenamed("file_path", "source_file")
    unrecovered_df = statuses_df.join(lines_df, "source_file", "anti").withColumns(
        {"line_no": F.lit(0), "repairs": F.array(), "problem": F.lit("not_recovered")}
    )
    recovered_df = lookup_join(lines_df, statuses_df, ["source_file"], "inner")
    return recovered_df.unionByName(unrecovered_df, allowMissingColumns=True).select(
        *SHEET_LINES.names,
        "status",
        "repairs",
        "problem",
        "suggested_end_date",
        "suggested_amount",
    )


def _find_tables(rows_df: DataFrame, sheet: str) -> DataFrame:
    """Find the header row and candidate column positions of the longest table in each file.

    A sheet's header is the first row matching all four columns, falling back to three. The longest
    table is used because notes and drafts are shorter. Ties are resolved in favour of ``sheet``.
    """
    normalized_names = F.transform(
        "cells", lambda cell: F.regexp_replace(F.lower(cell), "[^a-z]", "")
    )
    header_matches = {
        f"{column}_in": _match_header_columns(column) for column in SALES_HEADERS
    }
    missing_count = sum((F.size(name) == 0).cast("int") for name in header_matches)
    known_header_pattern = "|".join(
        itertools.chain(["account"], *HEADER_ALIASES.values())
    )
    # Pad the row, because a missing header in the last column has no cell.
    unmatched_positions = _find_positions(
        F.array_append("names", ""),
        lambda name: name.isNull() | ~name.rlike(known_header_pattern),
    )
    exact_count = F.size(
        F.array_intersect("cells", F.lit(list(SALES_HEADERS.values())))
    )
    header = F.struct(
        missing_count.alias("lost_headers"),
        F.col("row_no").alias("header_row"),
        (exact_count + missing_count < len(SALES_HEADERS)).alias("has_renamed_header"),
        *[
            F.when(F.size(name) > 0, F.col(name))
            .otherwise(unmatched_positions)
            .alias(name)
            for name in header_matches
        ],
    )
    negated_row_count = F.col("header.header_row") - F.col("last_row")
    on_other_sheet = (F.col("sheet_name") != sheet).alias("on_other_sheet")
    return (
        rows_df.withColumn("names", normalized_names)
        .withColumns(header_matches)
        .groupBy("file_path", "sheet_no", on_other_sheet)
        .agg(
            F.min(F.when(missing_count <= 1, header)).alias("header"),
            F.max("row_no").alias("last_row"),
        )
        .dropna(subset="header")
        .groupBy("file_path")
        .agg(
            F.min(
                F.struct(negated_row_count, "on_other_sheet", "sheet_no", "header")
            ).alias("table")
        )
        .select("file_path", "table.on_other_sheet", "table.sheet_no", "table.header.*")
    )


def _match_header_columns(column: str) -> Column:
    """Return the position of the first exact header match, else all positions of the best alias."""
    exact_position = F.array_position("cells", SALES_HEADERS[column]).cast("int")
    alias = F.get(F.array_intersect(F.lit(list(HEADER_ALIASES[column])), "names"), 0)
    return F.when(exact_position > 0, F.array(exact_position)).otherwise(
        _find_positions("names", lambda name: name == alias)
    )


def _find_positions(
    values: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    return F.array_compact(
        F.transform(values, lambda value, index: F.when(predicate(value), index + 1))
    )


def _resolve_column_position(column: str) -> Column:
    """Select a candidate position, preferring non-blank, non-zero cells; null if they conflict."""

    def get_cell(position: Column) -> Column:
        return F.trim(F.get("cells", position - 1))

    populated_positions = F.filter(
        f"{column}_in", lambda position: ~get_cell(position).isin("", "0")
    )
    is_unambiguous = (
        F.size(F.array_distinct(F.transform(populated_positions, get_cell))) <= 1
    )
    return F.when(
        is_unambiguous, F.get(F.concat(populated_positions, f"{column}_in"), 0)
    )


def _parse_lines(rows_df: DataFrame) -> DataFrame:
    positions = {column: F.col(f"{column}_at") for column in SALES_HEADERS}
    rows_df = rows_df.withColumns(
        {f"{column}_at": _resolve_column_position(column) for column in positions}
    )
    rows_df, cells = pick_cells(rows_df, positions)
    has_multiple_candidates = (
        F.greatest(*[F.size(f"{column}_in") for column in positions]) > 1
    )
    amount = cells["amount"]
    end_date = cells["end_date"]
    parsed_amount = F.when(~amount.is_number, parse_amount(amount.stored))
    parsed_date = F.when(~end_date.is_number, parse_moment(end_date.stored))
    repairs = {
        "sheet_name": F.col("on_other_sheet"),
        "title_rows": F.col("header_row") > 1,
        "header_names": F.col("has_renamed_header"),
        "guessed_column": has_multiple_candidates | (F.col("lost_headers") > 0),
        "text_amount": parsed_amount.isNotNull(),
        "text_date": parsed_date.isNotNull(),
    }
    lines_df = rows_df.filter(any_filled(cells.values())).withColumns(
        {
            "source_file": F.col("file_path"),
            "line_no": F.col("row_no") - 1,
            "site": cells["site"].text(),
            "end_date": F.coalesce(end_date.moment(), parsed_date),
            "item_name": cells["item_name"].text(),
            "amount": F.coalesce(amount.money(), parsed_amount),
        }
    )
    applied_repairs = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in repairs.items()])
    )

    def is_unresolved(column: str) -> Column:
        return positions[column].isNull() | (
            cells[column].is_filled() & F.col(column).isNull()
        )

    problem = (
        F.when(is_unresolved("amount"), "bad_amount")
        .when(is_unresolved("end_date"), "bad_date")
        .when(is_unresolved("site") | is_unresolved("item_name"), "bad_name")
    )
    return lines_df.select(
        *SHEET_LINES.names, applied_repairs.alias("repairs"), problem.alias("problem")
    )


def _suggest_dates(lines_df: DataFrame) -> DataFrame:
    """Suggest an adjacent timestamp for each invalid date, unless the surrounding dates differ.

    This relies on point-of-sale exports being in chronological order. Each window partition covers
    one sheet, so its size is bounded by the file format's row limit.
    """

    def get_last_timestamp(order: Column) -> Column:
        window = Window.partitionBy("source_file").orderBy(order)
        return F.last("end_date", ignorenulls=True).over(window)

    previous_ts = get_last_timestamp(F.asc("line_no"))
    next_ts = get_last_timestamp(F.desc("line_no"))
    is_unambiguous = F.coalesce(
        previous_ts.cast("date") == next_ts.cast("date"), F.lit(True)
    )
    suggestion = F.when(
        (F.col("problem") == "bad_date") & is_unambiguous,
        F.coalesce(previous_ts, next_ts),
    )
    return lines_df.withColumn("suggested_end_date", suggestion)


def _suggest_amounts(lines_df: DataFrame) -> DataFrame:
    """Suggest the amount that balances a day to zero when exactly one amount is unresolved."""
    date = F.coalesce("end_date", "suggested_end_date").cast("date")
    day_window = Window.partitionBy("source_file", "site", date)
    is_unresolved = F.col("problem") == "bad_amount"
    is_only_unresolved = (
        is_unresolved
        & date.isNotNull()
        & (F.count_if(is_unresolved).over(day_window) == 1)
    )
    balancing_amount = (-F.sum("amount").over(day_window)).try_cast(MONEY)
    return lines_df.withColumn(
        "suggested_amount", F.when(is_only_unresolved, balancing_amount)
    )
