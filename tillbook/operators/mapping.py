"""Manually maintained maps from item names to accounts and from site names to site codes.

Names are matched exactly. If a name has duplicate rows, the one with the lowest ``row_no`` is its
*effective row*. A code that is ``-`` or blank means "not yet coded" and resolves to null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.running import with_row_number
from tillbook.functions.names import PLACEHOLDER_CODE, clean_code
from tillbook.rules import DEFAULT_RULES
from tillbook.schemas import ITEM_MAP, LINE_KEY, SITE_MAP


@dataclass(frozen=True)
class MapSpec:
    """A map's name, lookup key column, code column and schema."""

    name: str
    key: str
    code: str
    schema: StructType

    @property
    def values(self) -> list[str]:
        """The value columns returned by a lookup."""
        return [
            column for column in self.schema.names if column not in ("row_no", self.key)
        ]


ITEMS = MapSpec("item", "item_name", "gl_account", ITEM_MAP)
SITES = MapSpec("site", "site", "site_id", SITE_MAP)


def deduplicate_map(code_map: DataFrame, spec: MapSpec) -> DataFrame:
    """Keep the row with the lowest ``row_no`` for each non-null name, with its raw values."""
    return (
        code_map.filter(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(F.min(F.struct("row_no", *spec.values)).alias("first"))
        .select(spec.key, "first.*")
    )


def current_codes(code_map: DataFrame, spec: MapSpec) -> DataFrame:
    """Return the effective row for each name, with blank and placeholder codes set to null."""
    return deduplicate_map(code_map, spec).withColumn(
        spec.code, clean_code(F.col(spec.code))
    )


def build_lookup_table(code_map: DataFrame, spec: MapSpec) -> DataFrame:
    """Build a lookup table with one row per name and only the key and value columns."""
    return current_codes(code_map, spec).drop("row_no")


def lookup_codes(
    df: DataFrame,
    lookup_table: DataFrame,
    spec: MapSpec,
    spread_by: Sequence[str] = LINE_KEY,
) -> DataFrame:
    """Add the value columns of a ``build_lookup_table`` result, preserving the row count."""
    return lookup_join(df, lookup_table, [spec.key], spread_by=spread_by)


def lookup_item_codes(
    df: DataFrame, item_map: DataFrame, spread_by: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Add each item's ``gl_account`` and split flag ``pwc``, preserving the row count."""
    return lookup_codes(df, build_lookup_table(item_map, ITEMS), ITEMS, spread_by)


def lookup_site_ids(
    df: DataFrame, site_map: DataFrame, spread_by: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Add each site's ``site_id``, preserving the row count."""
    return lookup_codes(df, build_lookup_table(site_map, SITES), SITES, spread_by)


def find_uncoded(
    df: DataFrame, code_map: DataFrame, spec: MapSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct names in ``df`` that have no code, including null, per ``group_cols``."""
    coded = current_codes(code_map, spec).filter(F.col(spec.code).isNotNull())
    return df.select(*group_cols, spec.key).distinct().join(coded, spec.key, "anti")


def build_placeholder_rows(
    df: DataFrame, code_map: DataFrame, spec: MapSpec, first_seen_col: str | None = None
) -> DataFrame:
    """Build rows to append for names in ``df`` that are missing from the map, with code ``-``.

    Rows are ordered by each name's minimum ``first_seen_col`` value, if given, and then by name.
    """
    order_cols = [first_seen_col, spec.key] if first_seen_col else [spec.key]
    min_aggs = [F.min(name).alias(name) for name in ("row_no", *order_cols[:-1])]
    new_rows = (
        union_by_name(
            df.select(*order_cols), code_map.select(spec.key, F.lit(0).alias("row_no"))
        )
        .groupBy(spec.key)
        .agg(*min_aggs)
        .filter(F.col(spec.key).isNotNull() & F.col("row_no").isNull())
    )
    null_values = {column: F.lit(None).cast("string") for column in spec.values}
    new_rows = new_rows.withColumns({**null_values, spec.code: F.lit(PLACEHOLDER_CODE)})
    return assign_next_row_numbers(new_rows, code_map, order_cols).select(
        *spec.schema.names
    )


def assign_next_row_numbers(
    new_rows: DataFrame, code_map: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Assign consecutive ``row_no`` values to ``new_rows``, starting after the map's maximum."""
    (max_row_no,) = code_map.agg(F.max("row_no")).first()
    numbered = with_row_number(new_rows, "row_no", [], order_cols)
    return numbered.withColumn("row_no", F.col("row_no") + (max_row_no or 0))


def resolve_duplicates(
    item_map: DataFrame, site_map: DataFrame, flag: str = DEFAULT_RULES.split.flag
) -> DataFrame:
    """Return the effective row per map and name, and whether any duplicate is ``conflicting``.

    A duplicate conflicts if it would post differently because its code or split flag differs.
    """

    def normalize_map(code_map: DataFrame, spec: MapSpec) -> DataFrame:
        renamed = code_map.withColumnsRenamed(
            {spec.key: "lookup_name", spec.code: "code"}
        )
        return renamed.withColumns(
            {"map_name": F.lit(spec.name), "code": clean_code(F.col("code"))}
        )

    posting_values = F.struct("code", F.col("pwc").eqNullSafe(flag))
    return (
        normalize_map(item_map, ITEMS)
        .unionByName(normalize_map(site_map, SITES), allowMissingColumns=True)
        .filter(F.col("lookup_name").isNotNull())
        .groupBy("map_name", "lookup_name")
        .agg(
            F.min(F.struct("row_no", "code", "pwc")).alias("first"),
            F.count("*").alias("row_count"),
            (F.min(posting_values) != F.max(posting_values)).alias("conflicting"),
        )
        .select("map_name", "lookup_name", "first.*", "row_count", "conflicting")
    )
