"""Posting rule validation and audit sampling for the stored journal."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import union_by_name
from tillbook.distributed.running import with_running_line_total
from tillbook.functions.money import difference, total
from tillbook.operators.journal import (
    adjusting_entries,
    can_be_reposted,
    entry_base_aggregates,
    is_sales_line,
    split_entries,
)
from tillbook.rules import DEFAULT_RULES, PostingRules, SplitRule
from tillbook.schemas import LINE_KEY, MONEY_TOTAL, SITE_DAY, SITE_MONTH


def audit_stored_entries(
    journal: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Return adjusting legs that are ``missing``, ``surplus`` or have a ``wrong_amount``.

    Expected amounts are recomputed from the stored sales lines using their stored codes.
    Imported days with unknown flags cannot be validated and are skipped.
    """
    journal = journal.filter(can_be_reposted())
    days = (
        journal.filter(is_sales_line())
        .groupBy(*SITE_DAY)
        .agg(*entry_base_aggregates(rules))
    )
    expected = F.col("expected_amount")
    stored = F.col("stored_amount")
    problem = (
        F.when(stored.isNull(), "missing")
        .when(expected.isNull(), "surplus")
        .when(expected != stored, "wrong_amount")
    )
    return (
        union_by_name(
            adjusting_entries(days, rules).withColumnRenamed(
                "amount", "expected_amount"
            ),
            journal.filter(~is_sales_line()).withColumnRenamed(
                "amount", "stored_amount"
            ),
        )
        .groupBy(*SITE_DAY, "leg")
        .agg(
            F.sum(expected).alias("expected_amount"),
            F.sum(stored).alias("stored_amount"),
        )
        .select(*SITE_DAY, "leg", problem.alias("problem"), expected, stored)
        .filter(F.col("problem").isNotNull())
    )


def restate_split_entries(journal: DataFrame, rule: SplitRule) -> DataFrame:
    """Compare stored split totals with totals recomputed under ``rule``.

    Returns both totals and their ``delta`` per site, month and split leg.
    Imported days with unknown flags are excluded from both totals.
    """
    journal = journal.filter(can_be_reposted())
    days = (
        journal.filter(is_sales_line() & (F.col("pwc") == rule.flag))
        .groupBy(*SITE_MONTH, "business_date")
        .agg(F.sum("amount").alias("split_base"))
    )
    account_codes = [leg.account for leg in rule.legs.values()]
    account_by_leg = F.map_from_arrays(F.lit(list(rule.legs)), F.lit(account_codes))
    stored_entries = journal.filter(F.col("leg").isin(*rule.legs))
    return (
        union_by_name(
            stored_entries.withColumnRenamed("amount", "stored"),
            split_entries(days, rule).withColumnRenamed("amount", "restated"),
        )
        .groupBy(*SITE_MONTH, "leg")
        .agg(
            account_by_leg[F.col("leg")].alias("gl_account"),
            total("stored").alias("stored_amount"),
            total("restated").alias("restated_amount"),
        )
        .withColumn("delta", difference("restated_amount", "stored_amount"))
    )


def monetary_unit_sample(
    journal: DataFrame, start: Decimal, interval: Decimal
) -> DataFrame:
    """Return a deterministic sample of each month's sales lines, weighted by absolute amount.

    Computes a running total of absolute amounts per month across all sites. A line is selected
    if its range of the running total contains any of the sampling points ``start``,
    ``start + interval``, ...; ``hits`` is the number of points it contains.
    """
    if interval <= 0:
        raise ValueError("the sampling interval must be positive")

    # Integer division is exact and much faster than decimal division.
    numerator, denominator = interval.as_integer_ratio()

    def count_points_up_to(amount: Column) -> Column:
        scaled_offset = ((amount - F.lit(start)) * denominator).cast("long")
        whole_intervals = F.call_function(
            "div", scaled_offset, F.lit(numerator).cast("long")
        )
        return F.when(amount >= F.lit(start), whole_intervals + 1).otherwise(0)

    lines = journal.filter(is_sales_line())
    lines = lines.select("period", *SITE_DAY, *LINE_KEY, "item_name", "amount")
    abs_amount = F.abs("amount")
    cumsum = F.col("running_total")
    return (
        with_running_line_total(
            lines, "running_total", abs_amount, ["period"], SITE_DAY
        )
        .withColumn("running_total", cumsum.cast(MONEY_TOTAL))
        .withColumn(
            "hits", count_points_up_to(cumsum) - count_points_up_to(cumsum - abs_amount)
        )
        .filter(F.col("hits") > 0)
    )
