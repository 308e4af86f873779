"""Track batches whose stored lines do not reconcile with their source lines.

Control totals are only available after the journal is written. A batch that fails the check is
therefore logged, and blocks all exports until it is reposted or withdrawn.
"""

from collections.abc import Collection
from urllib.parse import quote

from pyspark.sql import SparkSession

from tillbook import filesystem
from tillbook.operators.control_totals import ControlTotalError


class FailedBatchLog:
    """One marker file per batch that has ever failed, containing the batch ID until resolved."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def batches(self) -> set[str]:
        """Return the IDs of batches with unresolved failures."""
        paths = (
            f"{self.folder}/{name}"
            for name in filesystem.list_child_names(self.spark, self.folder)
        )
        return {filesystem.read_text_file(self.spark, path) for path in paths} - {""}

    def record(self, batch_ids: Collection[str]) -> None:
        for batch_id in batch_ids:
            filesystem.write_text_file(self.spark, self._note(batch_id), batch_id)

    def settle(self, batch_ids: Collection[str]) -> None:
        """Mark the batches as resolved.

        Call this once they are stored with matching control totals or removed from the journal.
        """
        for batch_id in self.batches() & set(batch_ids):
            filesystem.write_text_file(self.spark, self._note(batch_id), "")

    def require_none(self) -> None:
        """Raise if any failure is unresolved. Every journal export job calls this first."""
        if failed := ", ".join(sorted(self.batches())):
            raise ControlTotalError(
                f"control totals failed; post again or withdraw: {failed}"
            )

    def _note(self, batch_id: str) -> str:
        return f"{self.folder}/batch-{quote(batch_id, safe='')}.txt"
