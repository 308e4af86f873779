"""Site-day versioning: one version per batch that posted the day, plus the ledger's initial one.

Nightly batches are ordered by batch date, regardless of when they are posted. Any other batch is
ordered directly after the version it replaced. The journal stores the current version, and the
history table stores the rest.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import union_by_name
from tillbook.distributed.selective import filter_by_keys
from tillbook.functions.money import debit_and_credit_totals, difference
from tillbook.operators.cleaning import nightly_batch_date
from tillbook.operators.holdback import BATCH_DAY_KEY
from tillbook.schemas import SITE_DAY


def night() -> Column:
    """Return the row's batch date, or null if the batch is not nightly."""
    return nightly_batch_date(F.col("batch_id"))


def get_day_owners(journal: DataFrame, history: DataFrame) -> DataFrame:
    """Return the owning batch (``holder``) and ``is_superseded`` inputs per owned site-day."""
    batch_id = F.col("batch_id")
    is_current = F.col("in_force")
    owner = F.max(F.when(is_current, batch_id))
    received_date = F.max(F.when(is_current, F.col("received_at"))).cast("date")
    fallback_open_from = F.greatest(F.date_add(F.max(night()), 1), received_date)
    return (
        _non_withdrawn_rows(journal, history)
        .groupBy(*BATCH_DAY_KEY, is_current)
        .agg(F.max("received_at").alias("received_at"))
        .groupBy(*SITE_DAY)
        .agg(
            owner.alias("holder"),
            F.coalesce(nightly_batch_date(owner), fallback_open_from).alias(
                "open_from"
            ),
            F.collect_set(F.when(night().isNull(), batch_id)).alias("named_batches"),
        )
        .dropna(subset="holder")
    )


def is_superseded() -> Column:
    """Check whether the day's owning batch (``holder``) takes precedence over the row's batch.

    A batch may overwrite its own version, but not one that replaced it. A nightly batch is also
    superseded by a later nightly batch, and by a non-nightly batch that either followed such a
    batch or whose lines were received after the nightly batch's date.
    """
    batch_id = F.col("batch_id")
    was_replaced = F.array_contains("named_batches", batch_id) & (
        batch_id != F.col("holder")
    )
    return F.coalesce(was_replaced | (night() < F.col("open_from")), F.lit(False))


def number_versions(versions: DataFrame) -> DataFrame:
    """Add a 1-based ``version``. Expects one row per site-day and batch, with ``replaced_at``."""
    day_window = Window.partitionBy(*SITE_DAY)
    replaced_order = F.asc_nulls_last("replaced_at")
    dated_versions = versions.withColumn(
        "as_of",
        F.coalesce(night(), F.max(night()).over(day_window.orderBy(replaced_order))),
    )
    version_window = day_window.orderBy(
        F.isnotnull("batch_id"), "as_of", night().isNull(), replaced_order, "batch_id"
    )
    return dated_versions.withColumn(
        "version", F.row_number().over(version_window).cast("long")
    ).drop("as_of")


def build_audit_trail(journal: DataFrame, history: DataFrame) -> DataFrame:
    """List each non-withdrawn version with its batch date, superseded date, row count and totals."""
    version_stats = F.struct("in_force", "replaced_at", "row_count", "debit", "credit")
    versions = (
        _non_withdrawn_rows(journal, history)
        .groupBy(*BATCH_DAY_KEY, "in_force", "replaced_at")
        .agg(F.count("*").alias("row_count"), *debit_and_credit_totals())
        # Deduplicate: a version restored by a rollback appears in both tables.
        .groupBy(*BATCH_DAY_KEY)
        .agg(F.max(version_stats).alias("figures"))
        .select(*BATCH_DAY_KEY, "figures.*")
    )
    next_batch_date = F.lead(night()).over(
        Window.partitionBy(*SITE_DAY).orderBy("version")
    )
    return number_versions(versions).select(
        *SITE_DAY,
        "version",
        night().alias("batch_date"),
        next_batch_date.alias("superseded_on"),
        "in_force",
        "row_count",
        "debit",
        "credit",
        "batch_id",
    )


def journal_as_of(
    journal: DataFrame, history: DataFrame, as_of_date: date
) -> DataFrame:
    """Reconstruct the journal as of ``as_of_date`` (inclusive), regardless of posting order.

    A nightly version takes effect on its batch date, and any other on the date its lines were
    received, if known. A version never takes effect before its predecessor, and withdrawn versions
    are excluded. Recoding does not create a version, so rows have their most recent codes.
    """
    all_rows = _non_withdrawn_rows(journal, history)
    copy_priority = F.struct("in_force", "replaced_at")
    arrival_date = F.coalesce(night(), F.max("received_at").cast("date")).alias(
        "arrived"
    )
    # A version restored by a rollback appears in both tables; prefer the journal's copy.
    versions = all_rows.groupBy(*BATCH_DAY_KEY).agg(
        arrival_date, F.max(copy_priority).alias("copy")
    )
    effective_from = F.max("arrived").over(
        Window.partitionBy(*SITE_DAY).orderBy("version")
    )
    latest_versions = (
        number_versions(versions.select(*BATCH_DAY_KEY, "arrived", "copy.*"))
        .withColumn("is_later", F.coalesce(effective_from > as_of_date, F.lit(False)))
        .filter(~F.col("is_later"))
        .groupBy(*SITE_DAY)
        .agg(F.max_by(F.struct("batch_id", "in_force"), "version").alias("last"))
        .select(*SITE_DAY, "last.*")
    )
    snapshot = filter_by_keys(
        all_rows, latest_versions, per=["batch_id", "in_force"], match_nulls=True
    )
    return snapshot.select(*journal.columns)


def simulate_withdrawal(
    audit_trail: DataFrame, batch_ids: Collection[str]
) -> DataFrame:
    """Preview the effect of withdrawing ``batch_ids`` on each day of a ``build_audit_trail`` result.

    The ``outcome`` is ``restored``, ``removed``, or ``superseded`` if nothing would change. Each row
    also has the resulting ``batch_date`` and the deltas in the day's row count, debits and credits.
    """
    is_withdrawn = F.coalesce(F.col("batch_id").isin(list(batch_ids)), F.lit(False))
    delta_cols = {
        "row_count": "row_change",
        "debit": "debit_change",
        "credit": "credit_change",
    }
    remaining_version = F.when(~is_withdrawn, F.col("version"))
    current_rank = F.when(F.col("in_force"), 1)
    outcome = (
        F.when(F.bool_or(F.col("in_force") & ~is_withdrawn), "superseded")
        .when(F.bool_and(is_withdrawn), "removed")
        .otherwise("restored")
    )
    metric_aggs = [
        F.coalesce(F.max_by(metric, rank), F.lit(0)).alias(f"{prefix}_{metric}")
        for prefix, rank in (("new", remaining_version), ("old", current_rank))
        for metric in delta_cols
    ]
    deltas = {
        delta_col: difference(f"new_{metric}", f"old_{metric}")
        for metric, delta_col in delta_cols.items()
    }
    return (
        audit_trail.groupBy(*SITE_DAY)
        .agg(
            F.when(F.bool_or(is_withdrawn), outcome).alias("outcome"),
            F.max_by("batch_date", remaining_version).alias("batch_date"),
            *metric_aggs,
        )
        .dropna(subset="outcome")
        .withColumns(deltas | {"row_change": deltas["row_change"].cast("long")})
        .select(*SITE_DAY, "outcome", "batch_date", *deltas)
    )


def _non_withdrawn_rows(journal: DataFrame, history: DataFrame) -> DataFrame:
    return union_by_name(
        journal.withColumn("in_force", F.lit(True)),
        history.filter(~F.col("is_withdrawn")).withColumn("in_force", F.lit(False)),
    )
