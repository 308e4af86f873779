"""Build the journal: coded sales lines (leg 0) and adjusting entries per site-day (legs 1 to 5).

Entries are computed from the unrounded daily totals of sales lines, so one entry never triggers
another. Each entry nets to zero.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import round_to_cents
from tillbook.operators.cleaning import assign_period
from tillbook.operators.mapping import lookup_item_codes, lookup_site_ids
from tillbook.rules import (
    DEFAULT_RULES,
    SALES_LEG,
    UNKNOWN_FLAG,
    Leg,
    OffsetRule,
    PostingRules,
    SplitRule,
)
from tillbook.schemas import JOURNAL, MONEY, MONEY_TOTAL, SITE_DAY


def build_journal(
    lines: DataFrame,
    item_map: DataFrame,
    site_map: DataFrame,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the journal from valid sales ``lines``. Only partial sums per site-day are shuffled."""
    day_totals = daily_totals(lines, item_map, site_map, rules)
    return assemble_journal(
        code_lines(lines, item_map, site_map), adjusting_entries(day_totals, rules)
    )


def code_lines(lines: DataFrame, item_map: DataFrame, site_map: DataFrame) -> DataFrame:
    """Add ``gl_account``, ``pwc`` and ``site_id`` to each line."""
    return lookup_site_ids(lookup_item_codes(lines, item_map), site_map)


def daily_totals(
    lines: DataFrame,
    item_map: DataFrame,
    site_map: DataFrame,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute ``daily_aggregates`` per site-day from valid sales ``lines`` and add ``site_id``."""
    day_totals = (
        lookup_item_codes(lines, item_map)
        .groupBy(*SITE_DAY)
        .agg(*daily_aggregates(rules))
    )
    return lookup_site_ids(day_totals, site_map, spread_by=["business_date"])


def daily_aggregates(rules: PostingRules = DEFAULT_RULES) -> list[Column]:
    """Return aggregates over coded lines: ``line_count``, ``net`` and ``entry_base_aggregates``."""
    return [
        F.count("*").alias("line_count"),
        F.sum("amount").alias("net"),
        *entry_base_aggregates(rules),
    ]


def entry_base_aggregates(
    rules: PostingRules = DEFAULT_RULES, condition: Column | None = None
) -> list[Column]:
    """Return sums of voucher sales (``offset_base``) and flagged sales (``split_base``).

    A line may contribute to both. A base is null if no lines match.
    """
    amount = (
        F.col("amount") if condition is None else F.when(condition, F.col("amount"))
    )
    is_voucher = F.col("gl_account") == rules.offset.voucher_account
    is_flagged = F.col("pwc") == rules.split.flag
    return [
        F.sum(F.when(is_voucher, amount)).cast(MONEY_TOTAL).alias("offset_base"),
        F.sum(F.when(is_flagged, amount)).cast(MONEY_TOTAL).alias("split_base"),
    ]


def is_sales_line() -> Column:
    return F.col("leg") == SALES_LEG


def can_be_reposted() -> Column:
    """Check whether a stored row's day has the data needed to recode it and rebuild its entries."""
    return ~F.col("pwc").eqNullSafe(UNKNOWN_FLAG)


def offset_entries(
    day_totals: DataFrame, rule: OffsetRule = DEFAULT_RULES.offset
) -> DataFrame:
    """Build legs 1 and 2 for each day whose rounded ``offset_base`` is nonzero.

    Leg 1 has the same sign as the voucher sales: it doubles the liability and is not a reversal.
    """
    return _explode_legs(day_totals, _offset_legs(rule))


def split_entries(
    day_totals: DataFrame, rule: SplitRule = DEFAULT_RULES.split
) -> DataFrame:
    """Build legs 3 to 5 for each day whose rounded ``split_base`` is nonzero.

    Leg 5 negates the sum of the two rounded shares, so the entry balances regardless of rounding.
    """
    return _explode_legs(day_totals, _split_legs(rule))


def adjusting_entries(
    day_totals: DataFrame, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Build the offset and split entries for each day in a single pass."""
    return _explode_legs(
        day_totals, F.concat(_offset_legs(rules.offset), _split_legs(rules.split))
    )


def assemble_journal(
    coded_lines: DataFrame, entries: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union sales lines and adjusting entries, selecting the journal columns plus ``keep``."""
    journal = coded_lines.withColumn("leg", F.lit(SALES_LEG))
    journal = journal.unionByName(entries, allowMissingColumns=True)
    return assign_period(journal).select(*JOURNAL.names, *keep)


def _offset_legs(rule: OffsetRule) -> Column:
    amount = round_to_cents("offset_base")
    return _build_legs("offset_base", rule.legs, [amount, -amount])


def _split_legs(rule: SplitRule) -> Column:
    receivable = round_to_cents(F.col("split_base") * F.lit(rule.receivable_ratio))
    discount = round_to_cents(F.col("split_base") * F.lit(rule.discount_ratio))
    return _build_legs(
        "split_base", rule.legs, [receivable, discount, -receivable - discount]
    )


def _build_legs(
    base_col: str, legs: Mapping[int, Leg], amounts: Sequence[Column]
) -> Column:
    """Build an array with one struct per leg; empty if ``base_col`` rounds to zero cents."""
    leg_structs = [
        F.struct(
            F.lit(leg_number).alias("leg"),
            F.lit(leg.account).alias("gl_account"),
            F.lit(leg.label).alias("item_name"),
            amount.cast(MONEY).alias("amount"),
        )
        for (leg_number, leg), amount in zip(legs.items(), amounts, strict=True)
    ]
    return F.when(round_to_cents(base_col) != 0, F.array(*leg_structs)).otherwise(
        F.array()
    )


def _explode_legs(day_totals: DataFrame, legs: Column) -> DataFrame:
    return day_totals.select("*", F.inline(legs)).drop(
        "line_count", "net", "offset_base", "split_base"
    )
