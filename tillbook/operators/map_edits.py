"""Apply the bookkeepers' change log to the item map.

Edits are ordered by ``edited_at`` and then ``edit_id``, regardless of log order, and duplicate
edits are applied once. Edit kinds other than ``set`` and ``delete`` are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.running import with_running_aggregate
from tillbook.functions.names import clean_code
from tillbook.operators.cleaning import drop_empty_amounts
from tillbook.operators.mapping import (
    ITEMS,
    deduplicate_map,
    lookup_item_codes,
    assign_next_row_numbers,
)
from tillbook.schemas import ITEM_MAP, LINE_KEY

SET = "set"
DELETE = "delete"


def last_edits(edits: DataFrame) -> DataFrame:
    """Return the latest valid edit for each item. ``edits`` may be a streaming DataFrame."""
    latest = (
        _filter_valid_edits(edits)
        .groupBy("item_name")
        .agg(F.max(_edit_struct()).alias("edit"))
    )
    return latest.select("item_name", "edit.*")


def build_upsert_rows(item_map: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Return all map rows for items whose latest edit is a ``set``, with that edit applied.

    The edit updates the item's effective row (lowest ``row_no``) and leaves its duplicates
    unchanged. New items are appended to the map in name order.
    """
    new_values = F.struct(*ITEMS.values).alias("new")
    set_edits = latest_edits.filter(F.col("edit_kind") == SET).select(
        "item_name", new_values
    )
    effective_rows = deduplicate_map(item_map, ITEMS).select(
        "item_name", F.col("row_no").alias("first_row")
    )

    matched = lookup_join(
        item_map,
        set_edits.join(effective_rows, "item_name"),
        ["item_name"],
        "inner",
        spread_by=["row_no"],
    )
    is_first = F.col("row_no") == F.col("first_row")
    updates = matched.withColumns(
        {
            name: F.when(is_first, F.col("new")[name]).otherwise(F.col(name))
            for name in ITEMS.values
        }
    )
    unmatched = set_edits.join(effective_rows, "item_name", "anti").select(
        "item_name", "new.*"
    )
    inserts = assign_next_row_numbers(unmatched, item_map, ["item_name"])
    return updates.select(*ITEM_MAP.names).unionByName(inserts)


def code_lines_as_of(
    sales: DataFrame, item_map: DataFrame, edits: DataFrame
) -> DataFrame:
    """Look up each line's codes as of its ``received_at``, with the ``edit_id`` then in effect.

    ``item_map`` is the snapshot before all edits. A direct join would fan out a frequent item's
    lines by its edits, so this as-of join unions both and forward-fills the latest edit.
    """
    lines = drop_empty_amounts(sales).select(
        *LINE_KEY, "item_name", "amount", F.col("received_at").alias("moment")
    )
    changes = _filter_valid_edits(edits).select(
        "item_name", F.col("edited_at").alias("moment"), _edit_struct().alias("edit")
    )
    # Edits sort before lines with the same timestamp.
    edit = F.col("edit")
    is_line = F.col("amount").isNotNull()
    timeline = with_running_aggregate(
        union_by_name(lines, changes),
        "edit",
        edit,
        ["item_name"],
        ["moment", is_line],
        F.max,
        LINE_KEY,
    )

    def resolve_value(column: str) -> Column:
        return F.when(edit.isNull(), F.col(column)).when(
            edit["edit_kind"] == SET, edit[column]
        )

    return lookup_item_codes(timeline.filter(is_line), item_map).select(
        *LINE_KEY,
        "item_name",
        "amount",
        clean_code(resolve_value("gl_account")).alias("gl_account"),
        resolve_value("pwc").alias("pwc"),
        edit["edit_id"].alias("edit_id"),
    )


def _filter_valid_edits(edits: DataFrame) -> DataFrame:
    return edits.filter(
        F.col("item_name").isNotNull() & F.col("edit_kind").isin(SET, DELETE)
    )


def _edit_struct() -> Column:
    """Pack an edit into a struct that sorts by ``edited_at`` and then ``edit_id``."""
    return F.struct("edited_at", "edit_id", "edit_kind", *ITEMS.values)
