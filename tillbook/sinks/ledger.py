"""Storage layout and access for the ledger, the root folder of all job output."""

import dataclasses
import functools
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import filesystem
from tillbook.distributed.joins import union_by_name
from tillbook.distributed.scratch import materialize, scratch_scope
from tillbook.distributed.threads import run_concurrently
from tillbook.schemas import (
    DATE,
    FINDINGS,
    BOOLEAN,
    ITEM_MAP,
    JOURNAL,
    LINE_KEY,
    TIMESTAMP_NTZ,
    LONG,
    TIMESTAMP,
    REAL,
    SHEET_LINES,
    SITE_DAY,
    SITE_MAP,
    SITE_MONTH,
    SUMMARY,
    TEXT,
    build_schema,
)
from tillbook.sinks.change_log import ChangeLog, find_changed_months
from tillbook.sinks.failed_proofs import FailedBatchLog
from tillbook.sinks.table import BUCKET, BatchTable, KeyedTable, Layout

# The journal columns plus lineage columns for the batch and delivery that posted each row.
JOURNAL_LAYOUT = Layout(
    schema=build_schema(JOURNAL, batch_id=TEXT, received_at=TIMESTAMP_NTZ),
    key=SITE_DAY,
    partition_by=("period", "business_date", BUCKET),
    bucket_by="site",
    sort_by=("site", "leg", *LINE_KEY),
    required="leg",
)
# Superseded versions of site-days, one per batch, retained for rollbacks and audits.
HISTORY_LAYOUT = dataclasses.replace(
    JOURNAL_LAYOUT,
    schema=build_schema(
        JOURNAL_LAYOUT.schema, replaced_at=TIMESTAMP, is_withdrawn=BOOLEAN
    ),
    key=(*SITE_DAY, "batch_id"),
)
# Entries exported to the general ledger, with the handover ID stored as ``batch_id``.
EXPORTED_LAYOUT = Layout(
    schema=build_schema(JOURNAL, batch_id=TEXT),
    key=(*SITE_MONTH, "batch_id"),
    partition_by=("period", "batch_id", BUCKET),
    bucket_by="site",
    sort_by=("site", "line_no"),
    required="line_no",
)
SUMMARY_LAYOUT = Layout(
    schema=SUMMARY,
    key=SITE_MONTH,
    partition_by=("period", BUCKET),
    bucket_by="site",
    sort_by=("site", "row_pos"),
    required="row_pos",
)
ITEM_MAP_LAYOUT = Layout.by_name(ITEM_MAP, "item_name", sort_by="row_no")
SITE_MAP_LAYOUT = Layout.by_name(SITE_MAP, "site", sort_by="row_no")

QUARANTINE = build_schema(SHEET_LINES, reason=TEXT, batch_id=TEXT)
REJECTED_FILES = build_schema(
    file_path=TEXT,
    sheet_name=TEXT,
    status=TEXT,
    first_bad_row=LONG,
    error=TEXT,
    batch_id=TEXT,
)
BATCH_DAYS = build_schema(site=TEXT, period=TEXT, business_date=DATE, batch_id=TEXT)
MAP_CONFLICTS = build_schema(
    map_name=TEXT,
    lookup_name=TEXT,
    outcome=TEXT,
    map_code=TEXT,
    map_pwc=TEXT,
    file_path=TEXT,
    row_no=LONG,
    code=TEXT,
    pwc=TEXT,
    batch_id=TEXT,
)
MODEL_SCORES = build_schema(metric=TEXT, value=REAL, batch_id=TEXT)


class Ledger:
    """The tables and files under one root folder. Each is created on first write."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.item_map = KeyedTable(
            spark, f"{root}/item_map", ITEM_MAP_LAYOUT, buckets=1
        )
        self.site_map = KeyedTable(
            spark, f"{root}/site_map", SITE_MAP_LAYOUT, buckets=1
        )
        self.journal = KeyedTable(spark, f"{root}/journal", JOURNAL_LAYOUT, buckets)
        self.history = KeyedTable(spark, f"{root}/history", HISTORY_LAYOUT, buckets)
        self.summary = KeyedTable(spark, f"{root}/summary", SUMMARY_LAYOUT, buckets)
        self.handed_over = KeyedTable(
            spark, f"{root}/handed_over", EXPORTED_LAYOUT, buckets
        )
        self.findings = BatchTable(
            spark, f"{root}/findings", FINDINGS, ("kind", *LINE_KEY)
        )
        self.quarantine = BatchTable(spark, f"{root}/quarantine", QUARANTINE, LINE_KEY)
        self.bad_records = BatchTable(
            spark, f"{root}/bad_records", QUARANTINE, LINE_KEY
        )
        self.rejected_files = BatchTable(
            spark, f"{root}/rejected_files", REJECTED_FILES, ("file_path",)
        )
        self.model_scores = BatchTable(
            spark, f"{root}/model_scores", MODEL_SCORES, ("metric",)
        )
        self.map_conflicts = BatchTable(
            spark,
            f"{root}/map_conflicts",
            MAP_CONFLICTS,
            ("map_name", "lookup_name", "file_path"),
        )
        self.batch_days = BatchTable(spark, f"{root}/batch_days", BATCH_DAYS, SITE_DAY)
        self.changes = ChangeLog(spark, f"{root}/changes", self.days_of)
        self.failed_proofs = FailedBatchLog(spark, f"{root}/failed_proofs")
        self._indexed_note = f"{self.batch_days.path}/_complete"
        self.upload_folder = f"{root}/upload"
        self.withdrawn_folder = f"{root}/withdrawn_uploads"
        self.handovers_folder = f"{root}/handovers"
        self.runs_folder = f"{root}/runs"

    @property
    def tables(self) -> dict[str, KeyedTable]:
        return {
            name: attr
            for name, attr in vars(self).items()
            if isinstance(attr, KeyedTable)
        }

    def seed(
        self,
        item_map: DataFrame | None = None,
        site_map: DataFrame | None = None,
        journal: DataFrame | None = None,
    ) -> "Ledger":
        """Seed the ledger from existing maps or a journal. Non-empty tables are skipped."""
        self.recover()
        if journal is not None and self.journal.is_empty():
            self._complete_index([journal] if "batch_id" in journal.columns else [])
        seed_data = {
            self.item_map: item_map,
            self.site_map: site_map,
            self.journal: journal,
        }
        load_tasks = [
            functools.partial(table.append, df)
            for table, df in seed_data.items()
            if df is not None and table.is_empty()
        ]
        run_concurrently(self.spark, *load_tasks)
        return self

    def recover(self) -> None:
        """Roll back writes interrupted by a crash. Every job that writes calls this first."""
        for name in self.tables.keys() & filesystem.list_child_names(
            self.spark, self.root
        ):
            self.tables[name].recover()

    def store_days(
        self,
        job: str,
        new_df: DataFrame,
        days: DataFrame,
        dropped: DataFrame | None = None,
    ) -> None:
        """Overwrite whole ``days`` in the journal and log the months changed by ``job``.

        ``new_df`` is evaluated twice. For a new batch, call ``index_days`` first.
        """
        affected_days = days if dropped is None else union_by_name(days, dropped)
        old_df = self.journal.read_matching(affected_days.select(*SITE_DAY))
        with self.changes.recording(job, find_changed_months(old_df, new_df)):
            self.journal.replace(new_df, keys=days, dropped=dropped)

    def index_days(self, days: DataFrame, batch_ids: Collection[str]) -> None:
        """Index the days these batches are about to write to the journal or history table.

        The index stores site-days rather than paths, so it stays valid when buckets are split.
        """
        days = days.select(*BATCH_DAYS.names)
        if indexed_ids := self.batch_ids() & set(batch_ids):
            days = days.subtract(self.batch_days.read_partitions(indexed_ids))
        self.batch_days.append(days)

    def batch_ids(self) -> set[str]:
        """Return the IDs of batches that have written a day, backfilling the index if needed."""
        if not filesystem.exists(self.spark, self._indexed_note):
            tables = self.journal, self.history
            self._complete_index(
                [table.read() for table in tables if not table.is_empty()]
            )
        return self.batch_days.partition_values()

    def days_of(self, batch_ids: Collection[str]) -> DataFrame:
        """Return each ``site, period, business_date, batch_id`` the batches may have written."""
        return self.batch_days.read_partitions(self.batch_ids() & set(batch_ids))

    def _complete_index(self, unindexed: list[DataFrame]) -> None:
        """Backfill the index from rows that no job has indexed, then mark it complete."""
        if unindexed:
            self.batch_days.append(
                union_by_name(*unindexed).select(*BATCH_DAYS.names).dropna().distinct()
            )
        filesystem.write_text_file(self.spark, self._indexed_note, "")

    def keep_history(self, *versions: DataFrame) -> None:
        """Upsert whole superseded days into the history table. Pass the oldest versions first.

        Rows that already have a ``replaced_at`` timestamp keep it, which preserves their version
        order.
        """
        if not versions:
            return
        now = datetime.now(UTC)
        timestamped_dfs = (
            df.withColumn(
                "replaced_at", _resolve_replaced_at(df, now + i * datetime.resolution)
            )
            for i, df in enumerate(versions)
        )
        with scratch_scope(self.spark):
            superseded_df = materialize(
                union_by_name(*timestamped_dfs).withColumn("is_withdrawn", F.lit(False))
            )
            if not superseded_df.isEmpty():
                self.history.replace(superseded_df, keys=superseded_df)

    def read_journal(self) -> DataFrame:
        """Read the full journal without its lineage columns."""
        return self.journal.read().select(*JOURNAL.names)

    def read_month(self, site: str, period: str) -> DataFrame:
        """Read one site-month across all runs, scanning only its partition and bucket."""
        return self.journal.read_partitions([period], bucket_of=site).select(
            *JOURNAL.names
        )

    def read_months(self, months: DataFrame) -> DataFrame:
        """Read all rows for each given ``site`` and ``period``, scanning only their buckets."""
        return self.journal.read_matching(months.select(*SITE_MONTH)).select(
            *JOURNAL.names
        )


def _resolve_replaced_at(df: DataFrame, default_timestamp: datetime) -> Column:
    existing_cols = ["replaced_at"] if "replaced_at" in df.columns else []
    return F.coalesce(*existing_cols, F.lit(default_timestamp))
