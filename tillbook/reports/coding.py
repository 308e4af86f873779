"""Data quality reports for item and site mappings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.running import with_row_number
from tillbook.distributed.scratch import materialize
from tillbook.functions.labels import format_line_description
from tillbook.functions.names import clean_code
from tillbook.operators.cleaning import drop_empty_amounts, select_valid_lines
from tillbook.operators.mapping import (
    ITEMS,
    SITES,
    MapSpec,
    current_codes,
    lookup_item_codes,
)
from tillbook.rules import DEFAULT_RULES, UploadFormat


def build_unmapped_worklist(
    sales: DataFrame, item_map: DataFrame, site_map: DataFrame
) -> DataFrame:
    """Return unmapped items and sites, with a ``priority`` rank by descending gross amount."""
    lines = select_valid_lines(sales)
    unmapped = union_by_name(
        _summarize_unmapped_usage(lines, item_map, ITEMS),
        _summarize_unmapped_usage(lines, site_map, SITES),
    )
    priority_order = [F.desc("gross_amount"), F.asc_nulls_last("lookup_name")]
    return with_row_number(unmapped, "priority", ["map_name"], priority_order)


def _summarize_unmapped_usage(
    lines: DataFrame, code_map: DataFrame, spec: MapSpec
) -> DataFrame:
    usage = lines.groupBy(spec.key).agg(
        F.count("*").alias("line_count"),
        F.sum(F.abs("amount")).alias("gross_amount"),
        F.min("business_date").alias("first_date"),
        F.max("business_date").alias("last_date"),
    )
    return (
        usage.join(current_codes(code_map, spec), spec.key, "left")
        .filter(F.col(spec.code).isNull())
        .select(
            F.lit(spec.name).alias("map_name"),
            F.col(spec.key).alias("lookup_name"),
            F.col("row_no").isNotNull().alias("in_map"),
            *usage.columns[1:],
        )
    )


def find_sheet_account_mismatches(sales: DataFrame, item_map: DataFrame) -> DataFrame:
    """Find items whose till-reported account differs from the mapped account that overrides it."""
    return (
        lookup_item_codes(drop_empty_amounts(sales), item_map)
        .filter(clean_code(F.col("sheet_account")) != F.col("gl_account"))
        .groupBy("item_name", "sheet_account", "gl_account")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("site").alias("site_count"),
            F.sum("amount").alias("amount"),
        )
    )


def find_description_collisions(
    journal: DataFrame, upload_format: UploadFormat = DEFAULT_RULES.upload
) -> DataFrame:
    """Find items whose names truncate to the same ledger description."""
    item_totals = materialize(
        journal.filter(F.col("item_name").isNotNull())
        .groupBy("item_name")
        .agg(F.count("*").alias("row_count"), F.sum("amount").alias("amount"))
        .withColumn(
            "description", format_line_description(F.col("item_name"), upload_format)
        )
    )
    collisions = (
        item_totals.groupBy("description")
        .agg(F.count("*").alias("name_count"))
        .filter(F.col("name_count") > 1)
    )
    return lookup_join(
        item_totals, collisions, ["description"], "inner", spread_by=["item_name"]
    ).select("item_name", "description", "name_count", "row_count", "amount")
