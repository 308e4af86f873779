"""Merge codes from the regional lookup workbooks into the chain's maps.

Existing codes are never overwritten. A code is merged only if it is missing from the map and all
workbooks that provide a code for the name agree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.functions.names import clean_code
from tillbook.operators.mapping import (
    ITEMS,
    SITES,
    MapSpec,
    current_codes,
    assign_next_row_numbers,
)

CONFIRMED = "confirmed"
OVERRULED = "overruled"
DISPUTED = "disputed"
FILLED = "filled"
ADDED = "added"

LOOKUP_KEY = ("map_name", "lookup_name")


def extract_proposals(entries: DataFrame, flag: str) -> DataFrame:
    """Return each workbook's first row per name if it has a code. ``pwc`` is ``flag`` or null."""
    return (
        entries.dropna(subset="lookup_name")
        .groupBy(*LOOKUP_KEY, "file_path")
        .agg(F.min(F.struct("row_no", "code", "pwc")).alias("first"))
        .select(*LOOKUP_KEY, "file_path", "first.*")
        .withColumns(
            {
                "code": clean_code(F.col("code")),
                "pwc": F.when(F.col("pwc") == flag, flag),
            }
        )
        .dropna(subset="code")
    )


def get_effective_rows(item_map: DataFrame, site_map: DataFrame) -> DataFrame:
    """Return the effective row per name as ``map_name, lookup_name, row_no, code, pwc``."""
    return union_by_name(
        *(
            current_codes(code_map, spec)
            .withColumnsRenamed({spec.key: "lookup_name", spec.code: "code"})
            .withColumn("map_name", F.lit(spec.name))
            for code_map, spec in ((item_map, ITEMS), (site_map, SITES))
        )
    )


def resolve_proposals(
    proposals: DataFrame, effective_rows: DataFrame, flag: str
) -> DataFrame:
    """Return ``book_count``, ``outcome``, one ``proposal`` and the map's row per proposed name."""
    posting_values = F.struct("code", "pwc")
    proposal = F.col("proposal")
    proposal_summary = proposals.groupBy(*LOOKUP_KEY).agg(
        F.count("*").alias("book_count"),
        F.min(posting_values).alias("proposal"),
        (F.min(posting_values) == F.max(posting_values)).alias("is_unanimous"),
    )
    current_values = F.struct("code", F.when(F.col("pwc") == flag, flag).alias("pwc"))
    is_coded = F.isnotnull("code")
    is_unanimous = F.col("is_unanimous")
    outcome = (
        F.when(is_coded & is_unanimous & (proposal == current_values), CONFIRMED)
        .when(is_coded, OVERRULED)
        .when(~is_unanimous, DISPUTED)
        .when(F.isnotnull("row_no"), FILLED)
        .otherwise(ADDED)
    )
    return proposal_summary.join(effective_rows, list(LOOKUP_KEY), "left").withColumn(
        "outcome", outcome
    )


def find_conflicts(proposals: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all proposals for disputed or overruled names, with ``outcome, map_code, map_pwc``."""
    conflicts = decisions.filter(F.col("outcome").isin(DISPUTED, OVERRULED)).select(
        *LOOKUP_KEY,
        "outcome",
        F.col("code").alias("map_code"),
        F.col("pwc").alias("map_pwc")
    )
    return lookup_join(
        proposals, conflicts, LOOKUP_KEY, "inner", spread_by=["file_path"]
    )


def build_merged_rows(
    code_map: DataFrame, spec: MapSpec, decisions: DataFrame
) -> DataFrame:
    """Return the merged map rows for filled or added names, including existing duplicates."""
    map_decisions = decisions.filter(F.col("map_name") == spec.name)
    filled = map_decisions.filter(F.col("outcome") == FILLED)
    added = map_decisions.filter(F.col("outcome") == ADDED).select(
        "lookup_name", "proposal"
    )
    upserts = (
        union_by_name(filled, assign_next_row_numbers(added, code_map, ["lookup_name"]))
        .select("row_no", "lookup_name", "proposal.*")
        .withColumnsRenamed({"lookup_name": spec.key, "code": spec.code})
    )
    first_rows = filled.select("lookup_name", "row_no").toDF(spec.key, "first_row")
    existing_rows = lookup_join(
        code_map, first_rows, [spec.key], "inner", spread_by=["row_no"]
    )
    return union_by_name(upserts, existing_rows.filter("row_no != first_row")).select(
        *spec.schema.names
    )
