"""Queries that ingest folders of workbooks and CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.labels import PERIOD_TITLE_PREFIX
from tillbook.plans import intake
from tillbook.queries.workspace import (
    BATCH_ID,
    CSV_SUFFIX,
    WORKBOOK_SUFFIX,
    create_ledger,
    prepare_sales_workbooks,
    unpacked,
)
from tillbook.sources.dataset import Dataset
from tillbook.sources.folder import Folder, sales_drop_folder, list_files


def discover_sales_files(
    spark: SparkSession,
    data_dir: str,
    suffix: str = WORKBOOK_SUFFIX,
    excluded_text: str = PERIOD_TITLE_PREFIX,
) -> DataFrame:
    """List the sales workbooks in the drop folder, with their sizes."""
    path = unpacked(Dataset(spark, data_dir), "drop_files")
    return list_files(spark, sales_drop_folder(path, suffix, excluded_text)).drop(
        "modified_at"
    )


def validate_sales_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales workbook's validation status and first invalid row, if any."""
    folder = prepare_sales_workbooks(Dataset(spark, data_dir))
    scan = intake.read_sales_folder(folder, create_ledger(spark), BATCH_ID)
    return scan.outcomes.select("file_path", "status", "first_bad_row")


def scan_sales_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales lines from the workbooks that pass validation."""
    folder = prepare_sales_workbooks(Dataset(spark, data_dir))
    return intake.read_sales_folder(folder, create_ledger(spark), BATCH_ID).lines


def repair_drifted_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover sales lines from rejected workbooks using lenient parsing."""
    folder = prepare_sales_workbooks(Dataset(spark, data_dir))
    return intake.repair_sales_folder(folder, create_ledger(spark), BATCH_ID)


def repair_edited_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover lines from hand-edited workbooks with drafts and ambiguous or missing headers."""
    folder = prepare_sales_workbooks(Dataset(spark, data_dir), archive="edited_files")
    return intake.repair_sales_folder(folder, create_ledger(spark), BATCH_ID)


def scan_sales_csv(
    spark: SparkSession, data_dir: str, suffix: str = CSV_SUFFIX
) -> DataFrame:
    """Parse the CSV exports into sales lines, tagging malformed records with their error."""
    folder = Folder(unpacked(Dataset(spark, data_dir), "drop_files"), suffix)
    return intake.read_csv_folder(folder, create_ledger(spark), BATCH_ID)


def scan_mapping_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup workbooks into mapping tables and return their entries by file and row."""
    folder = Folder(unpacked(Dataset(spark, data_dir), "lookup_books"), recursive=True)
    return intake.load_lookup_workbooks(folder, create_ledger(spark), BATCH_ID).entries


def export_month_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the monthly workbooks to upload files and return their rows."""
    folder = Folder(unpacked(Dataset(spark, data_dir), "month_books"), recursive=True)
    return intake.export_month_workbooks(folder, create_ledger(spark), BATCH_ID).rows


def import_month_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the monthly workbooks into an empty journal and return the journal."""
    dataset = Dataset(spark, data_dir)
    folder = Folder(unpacked(dataset, "month_books"), recursive=True)
    ledger = create_ledger(spark).seed(*dataset.maps)
    intake.import_month_workbooks(folder, ledger, BATCH_ID)
    return ledger.read_journal()
