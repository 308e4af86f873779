"""Helpers that create per-query ledgers and staging folders in the shared scratch directory."""

from pyspark.sql import SparkSession

from tillbook.distributed.scratch import new_scratch_path
from tillbook.sinks.files import unpack_archive
from tillbook.sinks.ledger import Ledger
from tillbook.sources.dataset import Dataset
from tillbook.sources.folder import Folder, sales_drop_folder

BATCH_ID = "batch-1"
WORKBOOK_SUFFIX = "-2017.xlsx"
CSV_SUFFIX = "-2017.csv"


def create_ledger(spark: SparkSession) -> Ledger:
    return Ledger(spark, new_scratch_path(spark, "ledger"))


def unpacked(dataset: Dataset, archive: str) -> str:
    """Extract a dataset archive into a new scratch folder and return its path."""
    path = new_scratch_path(dataset.spark, archive)
    unpack_archive(dataset.archive(archive), path)
    return path


def prepare_sales_workbooks(
    dataset: Dataset, suffix: str = WORKBOOK_SUFFIX, archive: str = "drop_files"
) -> Folder:
    """Extract a dataset archive and return it as a drop folder of sales workbooks."""
    return sales_drop_folder(unpacked(dataset, archive), suffix)
