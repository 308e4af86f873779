"""Financial statements from the stored journal. Each aggregates before applying any window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.scratch import materialize
from tillbook.functions.labels import to_period
from tillbook.functions.money import (
    debit_and_credit_totals,
    difference,
    safe_divide,
    total,
)
from tillbook.rules import DEFAULT_RULES
from tillbook.schemas import MONEY_TOTAL, SITE_DAY


def trial_balance(journal: DataFrame) -> DataFrame:
    """Roll up monthly debits and credits to ``site_account``, ``account`` and ``period`` level."""
    group_cols = ["period", "gl_account", "site_id"]
    level = (
        F.when(F.grouping("gl_account") == 1, "period")
        .when(F.grouping("site_id") == 1, "account")
        .otherwise("site_account")
    )
    return (
        journal.groupBy(*group_cols)
        .agg(*debit_and_credit_totals(), F.count("*").alias("row_count"))
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            total("debit").alias("debit"),
            total("credit").alias("credit"),
            F.sum("row_count").alias("row_count"),
        )
        .withColumn("balance", difference("credit", "debit"))
        .select("level", *group_cols, "debit", "credit", "balance", "row_count")
    )


def account_roll_forward(journal: DataFrame) -> DataFrame:
    """Compute the daily opening balance, movements and closing balance per site and account."""
    prior_days_window = (
        Window.partitionBy("site", "gl_account")
        .orderBy("business_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    movement = difference("credit", "debit")
    opening = F.coalesce(F.sum(movement).over(prior_days_window), F.lit(0)).cast(
        MONEY_TOTAL
    )
    return (
        journal.filter(F.col("gl_account").isNotNull())
        .groupBy("site", "gl_account", "business_date")
        .agg(*debit_and_credit_totals())
        .select(
            "site",
            "gl_account",
            "business_date",
            opening.alias("opening"),
            "debit",
            "credit",
        )
        .withColumn("closing", (F.col("opening") + movement).cast(MONEY_TOTAL))
    )


def period_variance(journal: DataFrame) -> DataFrame:
    """Compute month-over-month variance per site and account, where the site has both months."""
    totals = (
        journal.filter(F.col("gl_account").isNotNull())
        .groupBy("site", F.trunc("business_date", "month").alias("month"), "gl_account")
        .agg(F.sum("amount").alias("total"))
    )
    # Explode each total into its own month (age 0) and the next month's prior amount (age 1).
    month_offset = F.col("age")
    month_window = Window.partitionBy("site", "period")
    has_both_months = F.min("youngest").over(month_window) < F.max("oldest").over(
        month_window
    )
    return (
        totals.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(
            "site",
            to_period(F.add_months("month", month_offset)).alias("period"),
            "gl_account",
        )
        .agg(
            total("total", where=month_offset == 0).alias("amount"),
            total("total", where=month_offset == 1).alias("prior_amount"),
            F.min(month_offset).alias("youngest"),
            F.max(month_offset).alias("oldest"),
        )
        .withColumn("is_compared", has_both_months)
        .filter("is_compared")
        .drop("youngest", "oldest", "is_compared")
        .withColumn("delta", difference("amount", "prior_amount"))
        .withColumn("delta_ratio", safe_divide(F.col("delta"), F.abs("prior_amount")))
    )


def tender_totals_by_day(
    journal: DataFrame, tender_account: str = DEFAULT_RULES.tender_account
) -> DataFrame:
    """Sum the amount ``collected`` per site-day and payment method, with its daily ``share``."""
    day_total = F.sum("collected").over(Window.partitionBy(*SITE_DAY))
    return (
        journal.filter(F.col("gl_account") == tender_account)
        .groupBy(*SITE_DAY, "item_name")
        .agg(F.count("*").alias("row_count"), (-F.sum("amount")).alias("collected"))
        .withColumn("share", safe_divide(F.col("collected"), day_total))
    )


def top_items_by_account(journal: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` items by absolute net amount per account and month, across sites.

    Spark also applies the rank limit before the window's shuffle, so no task receives all items.
    """
    account_key = ["period", "gl_account"]
    item_totals = materialize(
        journal.dropna(subset=["gl_account", "item_name"])
        .groupBy(*account_key, "item_name")
        .agg(
            F.sum("amount").alias("amount"),
            F.count_distinct("site").alias("site_count"),
        )
    )
    rank_window = Window.partitionBy(*account_key).orderBy(
        F.abs("amount").desc(), "item_name"
    )
    return (
        item_totals.withColumn("item_rank", F.row_number().over(rank_window))
        .filter(F.col("item_rank") <= limit)
        .join(
            item_totals.groupBy(*account_key).agg(
                total("amount").alias("account_total")
            ),
            account_key,
        )
        .select(
            *account_key,
            "item_rank",
            "item_name",
            "amount",
            "site_count",
            "account_total"
        )
    )
