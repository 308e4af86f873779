"""Maintain the current code of every item from a stream of mapping edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.map_edits import SET, last_edits
from tillbook.operators.mapping import ITEMS, deduplicate_map
from tillbook.schemas import LONG, TEXT, build_schema
from tillbook.sinks.table import KeyedTable, Layout
from tillbook.streaming import runner

ITEM_CODES = build_schema(item_name=TEXT, gl_account=TEXT, pwc=TEXT, edit_id=LONG)


class ItemCodes:
    """Maintains a ``table`` with one row per item, including the ``edit_id`` that last set it.

    The streaming state holds each item's latest edit. Deletions are retained as tombstones, so an
    older edit that arrives out of order cannot restore a deleted item.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        layout = Layout.by_name(ITEM_CODES, "item_name", sort_by="item_name")
        self.table = KeyedTable(spark, f"{root}/item_codes", layout)

    def seed(self, item_map: DataFrame) -> "ItemCodes":
        """Seed the table with the deduplicated ``item_map`` if the table is empty."""
        self.table.recover()
        if self.table.is_empty():
            self.table.append(deduplicate_map(item_map, ITEMS))
        return self

    def start(
        self, edits: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. See ``runner.start`` for trigger behavior."""
        checkpoint = f"{self.root}/progress/item_codes"
        return runner.start(
            last_edits(edits), self._store, checkpoint, "update", trigger_interval
        )

    def _store(self, latest_edits: DataFrame, batch_no: int) -> None:
        is_upsert = F.col("edit_kind") == SET
        self.table.replace(
            latest_edits.filter(is_upsert), dropped=latest_edits.filter(~is_upsert)
        )
