"""Diagnostics for site-days that do not net to zero.

``imbalances`` is the output of ``tillbook.operators.findings.reconcile_days``. Window partitions
hold one row per unbalanced day of a site, so their size is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.scratch import materialize
from tillbook.functions.money import round_to_cents
from tillbook.operators.cleaning import select_valid_lines
from tillbook.schemas import CENTS, LINE_KEY, SITE_DAY

EXTRA_LINE = "extra_line"
WRONG_SIGN = "wrong_sign"


def explain_imbalances(sales: DataFrame) -> DataFrame:
    """Return lines whose removal or sign flip would balance their day, as indicated by ``hint``.

    ``has_twin`` flags lines duplicated within a site-day, which suggests they were entered twice.
    """
    daily_net = (
        select_valid_lines(sales).groupBy(*SITE_DAY).agg(F.sum("amount").alias("net"))
    )
    lines = lookup_join(
        select_valid_lines(sales),
        daily_net.filter(round_to_cents("net") != 0),
        SITE_DAY,
        "inner",
    )
    net, amount = F.col("net"), F.col("amount")
    hints = F.array(
        F.when(round_to_cents(net - amount) == 0, EXTRA_LINE),
        F.when(round_to_cents(net - 2 * amount) == 0, WRONG_SIGN),
    )
    candidates = materialize(
        lines.select(
            *LINE_KEY,
            F.explode(hints).alias("hint"),
            *SITE_DAY,
            "item_name",
            "amount",
            round_to_cents(net).alias("off_by"),
        ).filter(F.col("hint").isNotNull())
    )
    # Duplicates share an amount and therefore a hint, so only the candidates need checking.
    duplicate_key = [*SITE_DAY, "hint", "item_name", "amount"]
    duplicates = (
        candidates.groupBy(*duplicate_key)
        .agg((F.count("*") > 1).alias("has_twin"))
        .filter("has_twin")
    )
    return lookup_join(candidates, duplicates, duplicate_key, match_nulls=True).fillna(
        False, ["has_twin"]
    )


def match_offsetting_days(imbalances: DataFrame, within_days: int = 7) -> DataFrame:
    """Pair nearby days of a site whose ``imbalances`` offset, which suggests misdated sales."""
    site_window = Window.partitionBy("site").orderBy(F.unix_date("business_date"))
    lookahead_window = site_window.rangeBetween(1, within_days)
    later_days = F.collect_list(F.struct("business_date", "amount")).over(
        lookahead_window
    )
    first_date = F.col("business_date")
    second_date = F.col("later.business_date")
    return (
        imbalances.withColumn("later", later_days)
        .withColumn("later", F.explode("later"))
        .filter(F.col("later.amount") == -F.col("amount"))
        .select(
            "site",
            first_date.alias("first_date"),
            second_date.alias("second_date"),
            "amount",
            (F.last_day(first_date) != F.last_day(second_date)).alias("crosses_period"),
        )
    )


def find_unbalanced_streaks(imbalances: DataFrame) -> DataFrame:
    """Return each site's streaks of consecutive unbalanced dates and its cumulative imbalance."""
    site_window = Window.partitionBy("site").orderBy("business_date")
    streak_id = F.unix_date("business_date") - F.row_number().over(site_window)
    running_total = F.sum("amount").over(
        Window.partitionBy("site").orderBy("first_date")
    )
    return (
        imbalances.withColumn("streak", streak_id)
        .groupBy("site", "streak")
        .agg(
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            F.count("*").alias("day_count"),
            F.sum("amount").cast(CENTS).alias("amount"),
        )
        .withColumn("cumulative_amount", running_total.cast(CENTS))
        .drop("streak")
    )
