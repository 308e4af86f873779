"""Convert journal rows to the ledger's ten-column upload format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import union_by_name
from tillbook.distributed.running import with_running_line_total, split_large_groups
from tillbook.functions.labels import (
    format_account,
    format_accounting_date,
    format_line_description,
)
from tillbook.functions.money import credit, debit
from tillbook.rules import DEFAULT_RULES, UploadFormat
from tillbook.schemas import LINE_KEY, SITE_MONTH

# Within a month, rows sort by date, with each day's sales lines before its adjusting entries. Ties
# are broken by source file order.
JOURNAL_ORDER = ("business_date", "leg")


def order_journal(journal: DataFrame) -> DataFrame:
    """Add ``row_pos``, the row number within each site-month.

    A normal-sized site-month is numbered in one task; a large one is split into blocks across tasks.
    """
    small_groups, large_groups = split_large_groups(
        journal, SITE_MONTH, spread_by=LINE_KEY
    )
    # Site names often share a prefix, so sorting on the hash first avoids string comparisons.
    month_window = Window.partitionBy(F.xxhash64(*SITE_MONTH), *SITE_MONTH)
    row_pos = F.row_number().over(month_window.orderBy(*JOURNAL_ORDER, *LINE_KEY))
    numbered = small_groups.withColumn("row_pos", row_pos.cast("long"))
    if large_groups is None:
        return numbered
    return union_by_name(
        numbered,
        with_running_line_total(
            large_groups, "row_pos", F.lit(1), SITE_MONTH, JOURNAL_ORDER
        ),
    )


def format_upload_rows(
    journal: DataFrame,
    layout: UploadFormat = DEFAULT_RULES.upload,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``keep`` and the ten upload columns. Uncoded rows have a null ``account``."""
    return journal.select(
        *keep,
        F.lit(layout.record).alias("record"),
        format_account(F.col("site_id"), F.col("gl_account"), layout).alias("account"),
        format_accounting_date(F.col("business_date"), layout).alias("accntg_date"),
        F.lit(layout.journal).alias("journal"),
        F.lit(layout.ref_1).alias("ref_1"),
        F.lit(layout.ref_2).alias("ref_2"),
        format_line_description(F.col("item_name"), layout).alias("description"),
        debit(F.col("amount")).alias("debit"),
        credit(F.col("amount")).alias("credit"),
        F.lit(layout.accrual_or_cash).alias("accrual_or_cash"),
    )


def upload_rows(
    journal: DataFrame, layout: UploadFormat = DEFAULT_RULES.upload
) -> DataFrame:
    """Build a journal's upload rows, including ``site``, ``period`` and ``row_pos``."""
    return format_upload_rows(
        order_journal(journal), layout, keep=[*SITE_MONTH, "row_pos"]
    )
