"""Queries that run each posting step in isolation for inspection. No lines are quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import labels
from tillbook.functions.money import credit, debit
from tillbook.functions.names import PLACEHOLDER_CODE
from tillbook.operators import cleaning, findings, journal, mapping, summary, upload
from tillbook.schemas import LINE_KEY, SITE_DAY, SITE_MONTH
from tillbook.sources.dataset import Dataset

_JOURNAL_KEY = (*SITE_DAY, "leg", *LINE_KEY)


def project_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sales columns required for posting."""
    return cleaning.project_sales(Dataset(spark, data_dir).sales)


def drop_empty_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sales lines with a null or zero amount."""
    return cleaning.drop_empty_amounts(project_sales(spark, data_dir))


def assign_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the business date and period to non-zero sales lines."""
    lines = drop_empty_amounts(spark, data_dir)
    return cleaning.assign_period(cleaning.assign_business_date(lines))


def lookup_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich non-zero sales lines with the item's account and split flag."""
    lines = drop_empty_amounts(spark, data_dir)
    return mapping.lookup_item_codes(lines, Dataset(spark, data_dir).item_map)


def lookup_site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich non-zero sales lines with the site ID."""
    lines = drop_empty_amounts(spark, data_dir)
    return mapping.lookup_site_ids(lines, Dataset(spark, data_dir).site_map)


def find_unmapped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold items that have no mapped account, with a placeholder code.

    Null item names are included because those lines also post without an account.
    """
    lines = drop_empty_amounts(spark, data_dir)
    items = mapping.find_uncoded(
        lines, Dataset(spark, data_dir).item_map, mapping.ITEMS
    )
    return items.withColumn("placeholder", F.lit(PLACEHOLDER_CODE))


def find_unmapped_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites that have sales but no mapped site ID, with a placeholder code.

    Null sites are excluded because posting quarantines those lines, so they need no site ID.
    """
    lines = drop_empty_amounts(spark, data_dir).filter(F.col("site").isNotNull())
    sites = mapping.find_uncoded(
        lines, Dataset(spark, data_dir).site_map, mapping.SITES
    )
    return sites.withColumn("placeholder", F.lit(PLACEHOLDER_CODE))


def list_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct site-days that have valid lines, with their site IDs."""
    dataset = Dataset(spark, data_dir)
    days = cleaning.select_valid_lines(dataset.sales).select(*SITE_DAY).distinct()
    return mapping.lookup_site_ids(days, dataset.site_map, spread_by=["business_date"])


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site-day with its period title and day of month."""
    days = (
        cleaning.select_valid_lines(Dataset(spark, data_dir).sales)
        .select(*SITE_DAY)
        .distinct()
    )
    return _with_period_labels(days)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site-day's labels, line count, net, and offset and split base amounts."""
    metric_columns = ["line_count", "net", "offset_base", "split_base"]
    days = _with_period_labels(_load_daily_totals(spark, data_dir))
    return days.select(*SITE_DAY, "site_id", "title", "day_of_month", *metric_columns)


def offset_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voucher offset entry for each site-day that has one."""
    return journal.offset_entries(_load_daily_totals(spark, data_dir))


def split_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split entry for each site-day that has one."""
    return journal.split_entries(_load_daily_totals(spark, data_dir))


def build_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a journal of mapped sales lines and adjusting entries from all valid lines."""
    dataset = Dataset(spark, data_dir)
    return journal.build_journal(
        cleaning.select_valid_lines(dataset.sales), *dataset.maps
    )


def reconcile_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site-days that do not net to zero, with the imbalance amount."""
    return findings.reconcile_days(Dataset(spark, data_dir).sales)


def finding_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finding message for each unbalanced site-day in the stored journal."""
    days = (
        Dataset(spark, data_dir)
        .journal.groupBy(*SITE_DAY)
        .agg(F.sum("amount").alias("net"))
    )
    return findings.filter_unbalanced_days(days).drop("amount")


def totals_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored journal's monthly totals by ledger account."""
    return summary.totals_by_account(Dataset(spark, data_dir).journal)


def totals_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored journal's monthly totals by payment method."""
    return summary.totals_by_item(Dataset(spark, data_dir).journal)


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-to-date summary for each stored month, in report order."""
    return summary.account_summary(Dataset(spark, data_dir).journal)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account summary of the delivered lines, sorted for display."""
    return summary.account_summary(build_journal(spark, data_dir)).orderBy(
        *SITE_MONTH, "row_pos"
    )


def order_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored journal with rows numbered within each site-month."""
    return upload.order_journal(Dataset(spark, data_dir).journal)


def format_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored journal rows to the ten-column upload format, keeping the journal key."""
    return upload.format_upload_rows(
        Dataset(spark, data_dir).journal, keep=_JOURNAL_KEY
    )


def account_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored (site_id, gl_account) pair with its formatted ledger account."""
    codes = Dataset(spark, data_dir).journal.select("site_id", "gl_account").distinct()
    return codes.withColumn(
        "account", labels.format_account(codes.site_id, codes.gl_account)
    )


def accounting_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored site-day with its date in the ledger's format."""
    days = Dataset(spark, data_dir).journal.select(*SITE_DAY).distinct()
    return days.withColumn(
        "accntg_date", labels.format_accounting_date(days.business_date)
    )


def line_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct item name in the stored journal with its ledger description."""
    names = Dataset(spark, data_dir).journal.select("item_name").distinct()
    return names.withColumn(
        "description", labels.format_line_description(names.item_name)
    )


def debit_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored journal row's signed amount into debit and credit columns."""
    df = Dataset(spark, data_dir).journal.select(*_JOURNAL_KEY, "amount")
    return df.withColumns({"debit": debit(df.amount), "credit": credit(df.amount)})


def _load_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return journal.daily_totals(
        cleaning.select_valid_lines(dataset.sales), *dataset.maps
    )


def _with_period_labels(days: DataFrame) -> DataFrame:
    title = labels.format_period_title(days.site, days.business_date)
    return days.withColumns(
        {"title": title, "day_of_month": F.dayofmonth("business_date")}
    )
