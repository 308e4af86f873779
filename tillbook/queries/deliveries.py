"""Data quality, completeness and timeliness checks for the files delivered by each site."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports import deliveries
from tillbook.reports.duplicates import duplicate_files
from tillbook.sources.dataset import Dataset


def check_single_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that contain more than one site."""
    return deliveries.find_multi_site_files(Dataset(spark, data_dir).sales)


def check_single_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site-days with multiple source files, one row per version."""
    return deliveries.find_multi_file_days(Dataset(spark, data_dir).sales)


def file_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's line counts and amounts by posting outcome."""
    return deliveries.file_control_totals(Dataset(spark, data_dir).sales)


def find_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that have the same sales lines under different file names."""
    return duplicate_files(Dataset(spark, data_dir).sales)


def group_overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files into connected components linked by shared site-days."""
    return deliveries.find_overlapping_file_groups(Dataset(spark, data_dir).sales)


def late_delivery_report(
    spark: SparkSession, data_dir: str, allowed_days: int = 7
) -> DataFrame:
    """Summarize delivery lag by site and month."""
    return deliveries.summarize_late_deliveries(
        Dataset(spark, data_dir).sales, allowed_days
    )


def missing_site_days(
    spark: SparkSession, data_dir: str, as_of: date = date(2017, 12, 10)
) -> DataFrame:
    """Return the ranges of consecutive dates for which a site reported no data."""
    dataset = Dataset(spark, data_dir)
    return deliveries.find_missing_site_days(dataset.sales, dataset.journal, as_of)
