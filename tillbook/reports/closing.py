"""Month-end close reports: readiness, summary tie-out and the impact of corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.scratch import materialize
from tillbook.functions.money import credit, debit, round_to_cents, total
from tillbook.operators.cleaning import (
    assign_single_batch,
    assign_period,
    select_valid_lines,
)
from tillbook.operators.holdback import is_quarantined, build_validated_deliveries
from tillbook.operators.journal import build_journal
from tillbook.operators.recoding import changed_totals
from tillbook.operators.summary import ACCOUNT_SECTION, TENDER_SECTION, summary_section
from tillbook.rules import DEFAULT_RULES, PostingRules
from tillbook.schemas import SITE_DAY, SITE_MONTH


def month_close_status(journal: DataFrame) -> DataFrame:
    """Report whether every day is posted, balanced and fully mapped, per site and month."""
    is_unmapped = F.col("site_id").isNull() | F.col("gl_account").isNull()
    daily_totals = journal.groupBy(*SITE_DAY).agg(
        F.sum("amount").alias("net"), F.count_if(is_unmapped).alias("blank_rows")
    )
    days_in_month = F.dayofmonth(F.last_day(F.max("business_date")))
    max_issue_count = F.greatest(
        "missing_days", "unbalanced_days", "blank_account_rows"
    )
    return (
        assign_period(daily_totals)
        .groupBy(*SITE_MONTH)
        .agg(
            F.count("*").alias("posted_days"),
            (days_in_month - F.count("*")).alias("missing_days"),
            F.count_if(round_to_cents("net") != 0).alias("unbalanced_days"),
            F.sum("blank_rows").alias("blank_account_rows"),
        )
        .withColumn("ready", max_issue_count == 0)
    )


def summary_tie_out(
    journal: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile upload and summary totals per site and month, including rows the summary omits."""
    amount = F.col("amount")
    section = summary_section(rules)
    return journal.groupBy(*SITE_MONTH).agg(
        total(debit(amount)).alias("upload_debit"),
        total(credit(amount)).alias("upload_credit"),
        total(amount, where=section == ACCOUNT_SECTION).alias("account_total"),
        total(amount, where=section == TENDER_SECTION).alias("tender_total"),
        total(amount, where=section.isNull()).alias("omitted_total"),
        F.count_if(section.isNull()).alias("omitted_rows"),
    )


def correction_deltas(
    sales: DataFrame,
    item_map: DataFrame,
    site_map: DataFrame,
    journal: DataFrame,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the per-account changes to stored days if ``sales`` were posted as one batch."""
    lines = select_valid_lines(assign_single_batch(sales))
    accepted_deliveries = build_validated_deliveries(
        lines, rules.one_site_per_file
    ).filter(~is_quarantined())
    stored_days = journal.select(*SITE_DAY).distinct()
    corrected_days = materialize(
        accepted_deliveries.select(*SITE_DAY).join(stored_days, list(SITE_DAY), "semi")
    )

    # Only totals are compared, so it is safe to pre-aggregate to one line per day and item.
    item_totals = materialize(
        lookup_join(lines, corrected_days, SITE_DAY, "semi")
        .groupBy(*SITE_DAY, "source_file", "item_name")
        .agg(F.min("line_no").alias("line_no"), F.sum("amount").alias("amount"))
    )
    old_journal = lookup_join(journal, corrected_days, SITE_DAY, "semi")
    new_journal = build_journal(item_totals, item_map, site_map, rules)
    return changed_totals(
        old_journal, new_journal, [*SITE_DAY, "site_id", "gl_account"], "stored_amount"
    )
