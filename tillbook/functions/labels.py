"""Formatting expressions for ledger fields and user-facing messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.money import round_to_cents
from tillbook.rules import DEFAULT_RULES, UploadFormat

PERIOD_TITLE_PREFIX = "Sales Entry"


def format_account(
    site_id: Column,
    gl_account: Column,
    upload_format: UploadFormat = DEFAULT_RULES.upload,
) -> Column:
    """The full ledger account, like ``101-4000.000``; null if either code is null."""
    return F.concat(
        site_id, F.lit("-"), gl_account, F.lit(upload_format.account_suffix)
    )


def format_accounting_date(
    date: Column, upload_format: UploadFormat = DEFAULT_RULES.upload
) -> Column:
    """Format a date using the ledger's date pattern, e.g. ``3/5/17``."""
    return F.date_format(date, upload_format.date_pattern)


def format_line_description(
    item_name: Column, upload_format: UploadFormat = DEFAULT_RULES.upload
) -> Column:
    """Truncate the item name to the ledger's description length without trimming whitespace."""
    return F.substring(item_name, 1, upload_format.description_length)


def to_period(date: Column) -> Column:
    """Return the accounting period of a date, e.g. ``2017-03``."""
    return F.date_format(date, "yyyy-MM")


def format_period_title(site: Column, date: Column) -> Column:
    """Format the title for a site and month, e.g. ``Sales Entry - North - March 2017``."""
    month = F.date_format(date, "MMMM yyyy")
    return F.concat(F.lit(f"{PERIOD_TITLE_PREFIX} - "), site, F.lit(" - "), month)


def format_imbalance_message(date: Column, amount: Column) -> Column:
    """Format the message for an unbalanced day, e.g. ``3-6-17 - off by $-12.50``."""
    day = F.date_format(date, "M-d-yy")
    return F.concat(day, F.lit(" - off by $"), round_to_cents(amount).cast("string"))
