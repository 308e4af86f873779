"""Reconcile a run's input and output totals to verify that no line was lost or duplicated."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import union_by_name
from tillbook.distributed.tally import MetricsObserver
from tillbook.functions.checksums import rows_checksum
from tillbook.functions.money import credit, total
from tillbook.operators.cleaning import drop_empty_amounts
from tillbook.operators.holdback import BATCH_DAY_KEY
from tillbook.operators.journal import is_sales_line
from tillbook.schemas import LINE_KEY

READ = "read"
DESTINATIONS = ("posted", "superseded", "held")
# Complete days net to zero, so a missing day only shows up in the other two metrics.
CONTROL_METRICS = ("line_count", "net", "credit")

Totals = Mapping[str, int | Decimal | str]


class ControlTotalError(RuntimeError):
    """Raised when a run's output totals do not match its input totals."""


def observe_control_totals(
    df: DataFrame, line_filter: Column | None = None
) -> MetricsObserver:
    """Collect ``CONTROL_METRICS`` for the sales lines in ``df`` while it is written."""
    amount = (
        F.col("amount") if line_filter is None else F.when(line_filter, F.col("amount"))
    )
    metrics = F.count(amount), total(amount), total(credit(amount))
    return MetricsObserver(
        df, *(column.alias(name) for name, column in zip(CONTROL_METRICS, metrics))
    )


def find_discrepancies(totals: Mapping[str, Totals]) -> dict[str, Decimal]:
    """Return ``READ`` minus the sum of ``DESTINATIONS`` per metric, omitting metrics that match."""
    written = [totals[name] for name in DESTINATIONS if name in totals]
    diffs = {
        metric: Decimal(totals[READ][metric])
        - sum(Decimal(output[metric]) for output in written)
        for metric in CONTROL_METRICS
    }
    return {metric: diff for metric, diff in diffs.items() if diff}


def reconcile_batches(
    sales: DataFrame, journal: DataFrame, history: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Reconcile each ``batch_id`` in ``sales`` against the stored tables, any time after a run.

    Returns line counts and credit totals for the input and for each destination. A batch
    ``ties_out`` if its stored lines exactly match the delivered ones by file, line number, item
    and amount. Withdrawn lines count as superseded.
    """
    destination = F.col("destination")
    metrics = [
        F.count("*").alias("lines"),
        total(credit(F.col("amount"))).alias("credit"),
        rows_checksum(*LINE_KEY, "item_name", "amount").alias("checksum"),
    ]

    def union_with_destination(**tables: DataFrame) -> DataFrame:
        return union_by_name(
            *(df.withColumn("destination", F.lit(name)) for name, df in tables.items())
        )

    # A version restored by a rollback appears in both tables and counts as posted.
    versions = (
        union_with_destination(posted=journal, superseded=history)
        .filter(is_sales_line())
        .groupBy(*BATCH_DAY_KEY, destination)
        .agg(*metrics)
        .groupBy(*BATCH_DAY_KEY)
        .agg(
            F.min(F.struct(destination, "lines", "credit", "checksum")).alias("counted")
        )
        .select("batch_id", "counted.*")
    )
    read_and_held = union_with_destination(
        read=drop_empty_amounts(sales), held=quarantine
    )
    filters = {name: destination == name for name in (READ, *DESTINATIONS)}
    line_counts = [
        total("lines", cond).cast("long").alias(f"{name}_lines")
        for name, cond in filters.items()
    ]
    credit_totals = [
        total("credit", cond).alias(f"{name}_credit") for name, cond in filters.items()
    ]
    checksum_diff = F.sum(
        F.when(filters[READ], F.col("checksum")).otherwise(-F.col("checksum"))
    )
    return (
        union_by_name(
            versions, read_and_held.groupBy("batch_id", destination).agg(*metrics)
        )
        .groupBy("batch_id")
        .agg(*line_counts, *credit_totals, (checksum_diff == 0).alias("ties_out"))
        .filter(F.col("read_lines") > 0)
    )
