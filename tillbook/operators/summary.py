"""Monthly summary per site: totals by ledger account, followed by tender totals by name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import format_account
from tillbook.functions.money import total
from tillbook.rules import DEFAULT_RULES, PostingRules
from tillbook.schemas import SITE_MONTH

ACCOUNT_SECTION = 1
TENDER_SECTION = 2


def summary_section(rules: PostingRules = DEFAULT_RULES) -> Column:
    """Return a journal row's summary section, or null if a field needed to label it is missing."""
    account = F.col("gl_account")
    is_tender = (account == rules.tender_account) & F.col("item_name").isNotNull()
    is_coded = (account != rules.tender_account) & F.col("site_id").isNotNull()
    return F.when(is_coded, ACCOUNT_SECTION).when(is_tender, TENDER_SECTION)


def summary_totals(
    journal: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute both sections in one aggregation: ``site, period, section, label, amount``."""
    account = format_account(F.col("site_id"), F.col("gl_account"), rules.upload)
    label = F.when(F.col("section") == TENDER_SECTION, F.col("item_name")).otherwise(
        account
    )
    return (
        journal.withColumn("section", summary_section(rules))
        .filter(F.col("section").isNotNull())
        .groupBy(*SITE_MONTH, "section", label.alias("label"))
        .agg(total("amount").alias("amount"))
    )


def totals_by_account(
    journal: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the account section: totals by full ledger account, excluding tenders."""
    account_rows = journal.filter(F.col("gl_account") != rules.tender_account)
    return summary_totals(account_rows, rules).drop("section")


def totals_by_item(
    journal: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the tender section, grouped by item name because all tenders share one account."""
    tender_rows = journal.filter(F.col("gl_account") == rules.tender_account)
    return summary_totals(tender_rows, rules).drop("section")


def order_summary(totals: DataFrame) -> DataFrame:
    """Add ``row_pos``. Each site-month window partition has only one row per account or tender."""
    report_window = Window.partitionBy(*SITE_MONTH).orderBy("section", "label")
    return totals.withColumn("row_pos", F.row_number().over(report_window).cast("long"))


def account_summary(
    journal: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Build the summary for every site and month in ``journal``, numbered in report order."""
    return order_summary(summary_totals(journal, rules))
