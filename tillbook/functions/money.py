"""Exact decimal arithmetic on signed amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.schemas import CENTS, MONEY, MONEY_TOTAL


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to cents using half-even rounding."""
    return F.bround(amount, 2).cast(CENTS)


def debit(amount: Column) -> Column:
    """Return a negative amount as a positive debit, otherwise 0."""
    return F.when(amount < 0, -amount).otherwise(0)


def credit(amount: Column) -> Column:
    """Return a positive amount as a credit, otherwise 0."""
    return F.when(amount > 0, amount).otherwise(0)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the amounts that satisfy ``where`` without rounding. Return 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if where is None else F.when(where, amount)
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(MONEY_TOTAL)


def debit_and_credit_totals() -> list[Column]:
    """Return aggregate expressions for the ``debit`` and ``credit`` totals of ``amount``."""
    amount = F.col("amount")
    return [total(debit(amount)).alias("debit"), total(credit(amount)).alias("credit")]


def difference(left_col: str, right_col: str) -> Column:
    """Return ``left_col - right_col``, cast to ``MONEY_TOTAL``."""
    return (F.col(left_col) - F.col(right_col)).cast(MONEY_TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def format_money(amount: Column) -> Column:
    """Format an amount exactly with two to four decimals as needed, e.g. ``0.50``, ``1200.125``."""
    text = F.when(amount == 0, "0.00")
    for scale in (2, 3):
        rounded = amount.cast(DecimalType(MONEY.precision, scale))
        text = text.when(rounded == amount, rounded.cast("string"))
    return text.otherwise(amount.cast("string"))
