"""Queries that replay a dataset's history through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.distributed.scratch import new_scratch_path
from tillbook.queries.workspace import WORKBOOK_SUFFIX, create_ledger
from tillbook.sinks.files import unpack_archive
from tillbook.sources.dataset import Dataset
from tillbook.sources.folder import sales_drop_folder
from tillbook.streaming.intake import WorkbookIntake
from tillbook.streaming.item_codes import ItemCodes
from tillbook.streaming.monitors import (
    DayBalanceMonitor,
    NewItemMonitor,
    SiteInactivityMonitor,
)
from tillbook.streaming.posting import start_posting
from tillbook.streaming.runner import StartJob, replay, time_spans


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the drop folder and return the log of accepted and rejected workbooks."""
    job = WorkbookIntake(spark, new_scratch_path(spark, "live"))
    folder = sales_drop_folder(new_scratch_path(spark, "drop_files"), WORKBOOK_SUFFIX)
    for files in time_spans(
        Dataset(spark, data_dir).archive("drop_files"), "modified_at"
    ):
        unpack_archive(files, folder.path)
        job.start(folder).awaitTermination()
    return job.log.read().select("file_path", "status", "line_count", "net")


def stream_post_latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the latest delivered version of each site-day and return the journal."""
    dataset = Dataset(spark, data_dir)
    ledger = create_ledger(spark).seed(*dataset.maps)
    _replay_sales(dataset, lambda sales: start_posting(sales, ledger))
    return ledger.read_journal()


def stream_day_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debits, credits and imbalance for each site-day."""
    job = DayBalanceMonitor(spark, new_scratch_path(spark, "live"))
    _replay_sales(Dataset(spark, data_dir), job.start)
    return job.table.read().drop("period")


def stream_new_item_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item names missing from the item map, with the first occurrence of each."""
    dataset = Dataset(spark, data_dir)
    job = NewItemMonitor(spark, new_scratch_path(spark, "live"))
    _replay_sales(dataset, lambda sales: job.start(sales, dataset.item_map))
    return job.table.read()


def stream_silent_sites(
    spark: SparkSession, data_dir: str, quiet_hours: int = 192
) -> DataFrame:
    """Return the start and end of each site's inactive periods longer than ``quiet_hours``."""
    job = SiteInactivityMonitor(spark, new_scratch_path(spark, "live"), quiet_hours)
    _replay_sales(Dataset(spark, data_dir), job.start)
    return job.table.read()


def stream_map_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all mapping edits and return the current codes for each item."""
    dataset = Dataset(spark, data_dir)
    job = ItemCodes(spark, new_scratch_path(spark, "live")).seed(dataset.item_map)
    replay(dataset.map_edits, "edited_at", new_scratch_path(spark, "feed"), job.start)
    return job.table.read()


def _replay_sales(dataset: Dataset, start_job: StartJob) -> None:
    replay(
        dataset.sales, "received_at", new_scratch_path(dataset.spark, "feed"), start_job
    )
