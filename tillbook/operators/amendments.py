"""Compute the adjusting entries that reconcile a general ledger with the journal."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import union_by_name
from tillbook.distributed.running import with_row_number, split_large_groups
from tillbook.distributed.scratch import materialize
from tillbook.distributed.selective import split_by_bloom_filter
from tillbook.functions.checksums import row_hash
from tillbook.operators.upload import JOURNAL_ORDER
from tillbook.schemas import MONEY, SITE_MONTH

_WITHIN_MONTH_KEY = (*JOURNAL_ORDER, "site_id", "gl_account", "item_name")
_ENTRY_KEY = (*SITE_MONTH, *_WITHIN_MONTH_KEY)
_DAY_KEY = (*SITE_MONTH, "business_date")


def compute_amendments(journal: DataFrame, booked: DataFrame) -> DataFrame:
    """Return the net ``amount`` of ``journal`` minus ``booked``, per day, leg, account and item.

    Both inputs must cover the same complete months. Lines redelivered unchanged cancel out. A
    remapped item produces a reversal on its old account and an entry on its new one, and a day
    removed from the journal is fully reversed. ``line_no`` starts at 1 for each site and month,
    with null codes sorted first.
    """
    signed_lines = union_by_name(
        journal, booked.withColumn("amount", -F.col("amount"))
    ).select(*_ENTRY_KEY, "amount")
    if not booked.isEmpty():
        signed_lines = materialize(
            split_by_bloom_filter(
                signed_lines, _find_changed_days(signed_lines), _DAY_KEY
            )[0]
        )
    small_groups, large_groups = split_large_groups(
        signed_lines, SITE_MONTH, spread_by=_WITHIN_MONTH_KEY
    )
    # The aggregation and the row numbering share a single shuffle by site and month.
    line_no = F.row_number().over(
        Window.partitionBy(*SITE_MONTH).orderBy(*_WITHIN_MONTH_KEY)
    )
    entries = _net_differences(small_groups.repartition(*SITE_MONTH)).withColumn(
        "line_no", line_no.cast("long")
    )
    if large_groups is None:
        return entries
    return union_by_name(
        entries,
        with_row_number(
            _net_differences(large_groups), "line_no", SITE_MONTH, _WITHIN_MONTH_KEY
        ),
    )


def _net_differences(signed_lines: DataFrame) -> DataFrame:
    net_amounts = signed_lines.groupBy(*_ENTRY_KEY).agg(
        F.sum("amount").cast(MONEY).alias("amount")
    )
    return net_amounts.filter(F.col("amount") != 0)


def _find_changed_days(signed_lines: DataFrame) -> DataFrame:
    """Return the days with a nonzero checksum, the sum of amounts weighted by 64-bit entry hash.

    A day whose checksum overflows counts as changed.
    """
    weighted = F.col("amount") * row_hash(*_WITHIN_MONTH_KEY).cast("decimal(19,0)")
    checksums = signed_lines.groupBy(*_DAY_KEY).agg(
        F.try_sum(weighted).alias("checksum")
    )
    return materialize(
        checksums.filter(~F.col("checksum").eqNullSafe(0)).select(*_DAY_KEY)
    )
