"""Export monthly journal entries incrementally to an append-only general ledger.

An upload file holds a whole month, so reimporting it after a late correction would post all the
other days twice. A handover exports only the delta against earlier handovers, and persists those
entries. The delta is computed from rows, so it does not matter which job changed the journal.
"""

import json
import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import filesystem
from tillbook.distributed.scratch import materialize, materialize_result, scratch_scope
from tillbook.operators.amendments import compute_amendments
from tillbook.rules import DEFAULT_RULES, PostingRules
from tillbook.sinks.ledger import Ledger
from tillbook.sinks.upload_files import write_upload_files

_BEGUN = "begun"
_STORED = "stored"
_EXPORTED = "exported"


def export_handover(
    ledger: Ledger,
    handover_id: str,
    periods: Collection[str],
    rules: PostingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the pending amendments for ``periods`` as upload files to the ``handover_folder``.

    A ledger that imports every handover exactly once matches the journal's daily net per account.
    Returns the ``site`` and ``period`` of each file. Unchanged months produce no files.

    Stored handover entries are immutable, since their files may already have been imported.
    A rerun writes the same files regardless of later changes. A handover that was interrupted
    while writing its files must be rerun before the next can start.
    """
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", handover_id):
        raise ValueError(
            f"{handover_id!r} cannot name a folder: use letters, digits and . _ -"
        )
    stored_ids = _get_handover_ids(ledger, _STORED)
    if (
        incomplete_ids := stored_ids
        - _get_handover_ids(ledger, _EXPORTED)
        - {handover_id}
    ):
        raise ValueError(
            f"repeat the handover {min(incomplete_ids)} first: its files are incomplete"
        )
    ledger.recover()
    if handover_id not in stored_ids:
        _store(ledger, handover_id, periods)
    return materialize_result(
        ledger.spark, lambda: _export_upload_files(ledger, handover_id, rules)
    )


def get_pending_amendments(ledger: Ledger, periods: Collection[str]) -> DataFrame:
    """Return the amendments a new handover would hold, reading only the ``periods`` partitions."""
    is_committed = F.col("batch_id").isin(sorted(_get_handover_ids(ledger, _STORED)))
    committed_entries = ledger.handed_over.read_partitions(periods).filter(is_committed)
    return compute_amendments(
        ledger.journal.read_partitions(periods), committed_entries
    )


def handover_folder(ledger: Ledger, handover_id: str) -> str:
    """Return a handover's output folder, which has one subfolder per month."""
    return f"{ledger.handovers_folder}/{handover_id}"


def _store(ledger: Ledger, handover_id: str, periods: Collection[str]) -> None:
    ledger.failed_proofs.require_none()
    spark, table = ledger.spark, ledger.handed_over
    is_retry = handover_id in _get_handover_ids(ledger, _BEGUN)
    filesystem.write_text_file(
        spark, _note(ledger, _BEGUN, handover_id), json.dumps(sorted(periods))
    )
    with scratch_scope(spark):
        entries = get_pending_amendments(ledger, periods).withColumn(
            "batch_id", F.lit(handover_id)
        )
        if table.is_empty() and not is_retry:
            # The first handover holds whole months, already evenly distributed across tasks.
            table.expect_buckets(ledger.journal.buckets())
            table.append_in_place(entries)
        else:
            stale_keys = (
                _read_handover_entries(ledger, handover_id)
                .select(*table.layout.key)
                .distinct()
            )
            table.replace(entries, dropped=materialize(stale_keys))
    filesystem.write_text_file(spark, _note(ledger, _STORED, handover_id), "")


def _export_upload_files(
    ledger: Ledger, handover_id: str, rules: PostingRules
) -> DataFrame:
    folder = handover_folder(ledger, handover_id)
    months = write_upload_files(
        _read_handover_entries(ledger, handover_id), folder, rules.upload
    )
    filesystem.write_text_file(ledger.spark, _note(ledger, _EXPORTED, handover_id), "")
    return months


def _read_handover_entries(ledger: Ledger, handover_id: str) -> DataFrame:
    periods = json.loads(
        filesystem.read_text_file(ledger.spark, _note(ledger, _BEGUN, handover_id))
    )
    return ledger.handed_over.read_partitions(periods).filter(
        F.col("batch_id") == handover_id
    )


def _get_handover_ids(ledger: Ledger, status: str) -> set[str]:
    """Return the IDs of the handovers that have reached ``status``."""
    return set(filesystem.list_child_names(ledger.spark, _note(ledger, status)))


def _note(ledger: Ledger, status: str, handover_id: str = "") -> str:
    return f"{ledger.runs_folder}/handovers/{status}/{handover_id}"
