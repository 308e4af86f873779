"""Month-end close, reporting and audit queries on the stored journal."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports import audit, closing, statements
from tillbook.rules import SplitRule
from tillbook.sources.dataset import Dataset


def month_close_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each site's month is complete, balanced and fully coded."""
    return closing.month_close_status(Dataset(spark, data_dir).journal)


def summary_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's summary with its upload file."""
    return closing.summary_tie_out(Dataset(spark, data_dir).journal)


def correction_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deltas that incoming corrections would apply to stored days."""
    data = Dataset(spark, data_dir)
    return closing.correction_deltas(data.sales, *data.maps, data.journal)


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trial balance across all sites."""
    return statements.trial_balance(Dataset(spark, data_dir).journal)


def account_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance for each site and account."""
    return statements.account_roll_forward(Dataset(spark, data_dir).journal)


def period_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's account totals with the previous month."""
    return statements.period_variance(Dataset(spark, data_dir).journal)


def tender_totals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site-day's takings by payment method."""
    return statements.tender_totals_by_day(Dataset(spark, data_dir).journal)


def top_items_by_account(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top items by absolute net amount for each account and month."""
    return statements.top_items_by_account(Dataset(spark, data_dir).journal, limit)


def audit_stored_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between stored adjusting entries and those derived from stored sales."""
    return audit.audit_stored_entries(Dataset(spark, data_dir).journal)


def restate_split_entries(
    spark: SparkSession,
    data_dir: str,
    receivable_ratio: Decimal = Decimal("0.25"),
    discount_ratio: Decimal = Decimal("0.75"),
) -> DataFrame:
    """Compute the monthly impact of applying different split ratios."""
    rule = SplitRule(receivable_ratio=receivable_ratio, discount_ratio=discount_ratio)
    return audit.restate_split_entries(Dataset(spark, data_dir).journal, rule)


def monetary_unit_sample(
    spark: SparkSession,
    data_dir: str,
    start: Decimal = Decimal(2500),
    interval: Decimal = Decimal(10000),
) -> DataFrame:
    """Select an audit sample of posted sales lines, weighted by absolute amount."""
    return audit.monetary_unit_sample(Dataset(spark, data_dir).journal, start, interval)
