"""Roll back batches that were posted in error.

Posting archives every replaced version of a day in the ledger's history, so a rollback needs only
the ledger. Withdrawn versions are archived too, flagged so they are never restored. The ledger's
index records which days each batch wrote, so the cost does not grow with the ledger's age.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.scratch import materialize, scratch_scope
from tillbook.distributed.selective import filter_by_keys
from tillbook.functions.money import debit_and_credit_totals
from tillbook.operators.cleaning import NIGHTLY_PREFIX, is_nightly
from tillbook.operators.holdback import BATCH_DAY_KEY
from tillbook.operators.versions import (
    build_audit_trail,
    night,
    number_versions,
    simulate_withdrawal,
)
from tillbook.plans.refresh import renew_months
from tillbook.rules import DEFAULT_RULES, PostingRules
from tillbook.schemas import SITE_DAY
from tillbook.sinks.ledger import Ledger
from tillbook.sinks.upload_files import with_file_paths

JOB_NAME = "roll_back"


def roll_back_batches(
    ledger: Ledger,
    start_date: date,
    end_date: date,
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Roll back the journal's nightly batches from ``start_date`` to ``end_date``, inclusive.

    A day last posted by one of these batches is restored to its previous version exactly as stored,
    or removed if it has none. Affected months are exported and summarised again, and findings are
    kept for auditing. The rollback is idempotent, and rerunning it completes an interrupted run.

    Returns each day that the batches posted, with its ``outcome`` (``restored``, ``removed``, or
    ``superseded`` by a later batch) and its current ``batch_date``, row count and totals.
    """
    return withdraw_batches(
        ledger, list_nightly_batches(ledger, start_date, end_date), rules
    )


def list_nightly_batches(ledger: Ledger, start_date: date, end_date: date) -> list[str]:
    """Return the IDs of nightly batches in the inclusive date range that wrote at least one day."""
    first_id, last_id = (
        f"{NIGHTLY_PREFIX}{batch_date}" for batch_date in (start_date, end_date)
    )
    return [
        batch
        for batch in ledger.batch_ids()
        if is_nightly(batch) and first_id <= batch <= last_id
    ]


def preview_withdrawal(ledger: Ledger, batch_ids: Collection[str]) -> DataFrame:
    """Preview the effect of ``withdraw_batches`` on each day, using ``simulate_withdrawal``.

    Does not modify the ledger, and reads only the partitions of the affected days.
    """
    days = ledger.days_of(batch_ids).select(*SITE_DAY)
    stored_dfs = (
        table.read_matching(days) for table in (ledger.journal, ledger.history)
    )
    return simulate_withdrawal(build_audit_trail(*stored_dfs), batch_ids)


def withdraw_batches(
    ledger: Ledger, batch_ids: Collection[str], rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Like ``roll_back_batches``, but for any batches by ID: folders, tables or micro-batches.

    Only stored versions can be restored. Lines that a stream skipped as stale were never stored,
    and a day completed by a later micro-batch belongs to that batch.
    """
    ledger.recover()
    days = ledger.days_of(batch_ids)
    is_withdrawn = F.col("batch_id").isin(list(batch_ids))
    already_pending = ledger.changes.pending()
    with scratch_scope(ledger.spark):
        to_revert = materialize(ledger.journal.read_near(days).filter(is_withdrawn))
        _mark_withdrawn(
            ledger, to_revert, ledger.history.read_near(days).filter(is_withdrawn)
        )
        if failed_ids := ledger.failed_proofs.batches() & set(batch_ids):
            to_revert = materialize(
                union_by_name(to_revert, _find_missing_days(ledger, failed_ids))
            )
        if not to_revert.isEmpty():
            to_revert = materialize(to_revert.select("period", *SITE_DAY).distinct())
            restored_rows = materialize(_get_previous_versions(ledger, to_revert))
            ledger.store_days(JOB_NAME, restored_rows, restored_rows, dropped=to_revert)
    ledger.failed_proofs.settle(batch_ids)

    # Read the rest from the tables, so changes made by earlier attempts are included.
    outcomes = materialize(
        _classify_outcomes(ledger, ledger.history.read_near(days).filter(is_withdrawn))
    )
    with scratch_scope(ledger.spark):
        changed_days = outcomes.filter(F.col("outcome") != "superseded")
        months = with_file_paths(
            changed_days.withColumn("period", F.explode("periods"))
        )
        renew_months(ledger, materialize(months), rules)
    ledger.changes.mark_published(
        [change for change in ledger.changes.pending() if change not in already_pending]
    )
    return outcomes.drop("periods")


def _mark_withdrawn(
    ledger: Ledger, current_rows: DataFrame, history_rows: DataFrame
) -> None:
    replaced = history_rows.filter(~F.col("is_withdrawn"))
    replaced = filter_by_keys(
        replaced, current_rows.select(*BATCH_DAY_KEY).distinct(), "anti"
    )
    versions = materialize(
        union_by_name(current_rows, replaced).withColumn("is_withdrawn", F.lit(True))
    )
    if not versions.isEmpty():
        ledger.history.replace(versions, keys=versions)


def _find_missing_days(ledger: Ledger, batch_ids: Collection[str]) -> DataFrame:
    """Return the days that the batches attempted to write but that have no journal rows."""
    days = ledger.days_of(batch_ids)
    stored_days = ledger.journal.read_near(days).select(*SITE_DAY).distinct()
    return lookup_join(days, stored_days, SITE_DAY, "anti", spread_by=["batch_id"])


def _read_non_withdrawn_history(ledger: Ledger, days: DataFrame) -> DataFrame:
    return ledger.history.read_matching(days.select(*SITE_DAY)).filter(
        ~F.col("is_withdrawn")
    )


def _get_previous_versions(ledger: Ledger, days: DataFrame) -> DataFrame:
    """Return the rows of each day's latest non-withdrawn version in the history."""
    history = _read_non_withdrawn_history(ledger, days)
    versions = number_versions(history.select(*BATCH_DAY_KEY, "replaced_at").distinct())
    latest_keys = versions.groupBy(*SITE_DAY).agg(
        F.max_by("batch_id", "version").alias("batch_id")
    )
    return filter_by_keys(history, latest_keys, match_nulls=True)


def _classify_outcomes(ledger: Ledger, withdrawn: DataFrame) -> DataFrame:
    """Classify each withdrawn day as removed, restored or superseded.

    A day is restored if a withdrawn version was current and one from the history has replaced it.
    """
    was_current = F.isnull("replaced_at").alias("was_in_force")
    days = withdrawn.select(
        *SITE_DAY, "period", was_current, night().alias("withdrawn_night")
    )
    days = materialize(days.distinct())
    history_keys = (
        _read_non_withdrawn_history(ledger, days).select(*BATCH_DAY_KEY).distinct()
    )
    current = ledger.journal.read_matching(days.select(*SITE_DAY))
    current = lookup_join(
        current,
        history_keys.withColumn("is_known", F.lit(True)),
        BATCH_DAY_KEY,
        match_nulls=True,
    )
    outcome = (
        F.when(F.count("leg") == 0, "removed")
        .when(F.max(night()) > F.max("withdrawn_night"), "superseded")
        .when(F.bool_or("was_in_force") & F.bool_or("is_known"), "restored")
        .otherwise("superseded")
    )
    return (
        union_by_name(days, current)
        .groupBy(*SITE_DAY)
        .agg(
            outcome.alias("outcome"),
            F.max(night()).alias("batch_date"),
            F.count("leg").alias("row_count"),
            *debit_and_credit_totals(),
            F.collect_set("period").alias("periods"),
        )
    )
