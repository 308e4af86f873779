"""Read item and site mappings from the bookkeepers' lookup workbooks. Codes are read as strings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.running import with_row_number
from tillbook.distributed.scratch import materialize
from tillbook.functions.cells import has_headers, pick_cells, under_headers
from tillbook.operators.mapping import ITEMS, SITES, MapSpec
from tillbook.sources.xlsx import sheet_rows

# Source sheet for each mapping, and its headers keyed by output column.
ITEM_SHEET = "Base"
ITEM_HEADERS = {"lookup_name": "(Item) Name", "code": "GL Account #", "pwc": "PWC"}
SITE_SHEET = "Site"
SITE_HEADERS = {"lookup_name": "Site", "code": "Site_ID"}


@dataclass(frozen=True)
class MappingScan:
    """Result of scanning a set of lookup workbooks.

    ``entries`` has ``file_path``, ``map_name``, ``row_no``, ``lookup_name``, ``code`` and ``pwc``
    as written, including duplicates and placeholders. ``rejected`` has ``file_path``,
    ``sheet_name``, ``status`` and ``error`` for each sheet that failed validation.
    """

    entries: DataFrame
    rejected: DataFrame

    def as_map(self, spec: MapSpec) -> DataFrame:
        """Combine all workbooks into the mapping for ``spec``, numbered by file path and row."""
        entries = self.entries.filter(F.col("map_name") == spec.name)
        numbered = with_row_number(
            entries, "position", [], ["file_path", "row_no"]
        ).drop("row_no")
        renames = {"position": "row_no", "lookup_name": spec.key, "code": spec.code}
        return numbered.withColumnsRenamed(renames).select(*spec.schema.names)


def scan_mapping_workbooks(files: DataFrame) -> MappingScan:
    """Parse both lookup sheets of each workbook. An invalid sheet does not affect the other."""
    headers = [*ITEM_HEADERS.values(), *SITE_HEADERS.values()]
    raw_rows = sheet_rows(files, lambda name: name in (ITEM_SHEET, SITE_SHEET), headers)
    item_positions = under_headers(ITEM_HEADERS, headers)
    site_positions = under_headers(SITE_HEADERS, headers)
    positions = {
        name: _choose_by_sheet(item_positions[name], site_positions.get(name))
        for name in ITEM_HEADERS
    }
    raw_rows, cells = pick_cells(raw_rows, positions)
    has_required_headers = _choose_by_sheet(
        has_headers(ITEM_HEADERS.values()), has_headers(SITE_HEADERS.values())
    )
    rows = materialize(
        raw_rows.select(
            "file_path",
            "sheet_name",
            "error",
            _choose_by_sheet(F.lit(ITEMS.name), F.lit(SITES.name)).alias("map_name"),
            has_required_headers.alias("has_headers"),
            (F.col("row_no") - 1).alias("row_no"),
            *[cell.text().alias(name) for name, cell in cells.items()],
        )
    )
    is_entry = (
        F.col("has_headers")
        & (F.col("row_no") > 0)
        & F.coalesce(*ITEM_HEADERS).isNotNull()
    )
    entries = rows.filter(is_entry).select(
        "file_path", "map_name", "row_no", *ITEM_HEADERS
    )
    unreadable_files = rows.filter(F.col("error").isNotNull()).select("file_path")
    entries = lookup_join(
        entries, unreadable_files, ["file_path"], "anti", spread_by=["row_no"]
    )
    return MappingScan(entries, _find_rejected_sheets(rows))


def _choose_by_sheet(item_value: Column, site_value: Column | None) -> Column:
    return F.when(F.col("sheet_name") == ITEM_SHEET, item_value).otherwise(site_value)


def _find_rejected_sheets(rows: DataFrame) -> DataFrame:
    def build_sheet_status(sheet_name: str) -> Column:
        is_valid = F.bool_or(
            F.when(F.col("sheet_name") == sheet_name, F.col("has_headers"))
        )
        status = (
            F.when(F.max("error").isNotNull(), "unreadable")
            .when(is_valid.isNull(), "missing_sheet")
            .when(~is_valid, "missing_column")
        )
        return F.struct(F.lit(sheet_name).alias("sheet_name"), status.alias("status"))

    sheet_statuses = F.array(
        build_sheet_status(ITEM_SHEET), build_sheet_status(SITE_SHEET)
    )
    return (
        rows.groupBy("file_path")
        .agg(sheet_statuses.alias("sheets"), F.max("error").alias("error"))
        .select("file_path", F.inline("sheets"), "error")
        .filter(F.col("status").isNotNull())
    )
