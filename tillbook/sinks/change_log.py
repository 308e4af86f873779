"""Write-ahead log that tracks the site-months changed by each journal write until published.

A change is logged before the journal is modified, so a crash can at worst leave extra changes
pending. Later states are recorded with empty marker files. Entries are never updated or deleted.
"""

import itertools
import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import filesystem
from tillbook.distributed.joins import union_by_name
from tillbook.functions.checksums import CHECKSUM_TYPE, row_hash, rows_checksum
from tillbook.schemas import JOURNAL, LONG, SITE_MONTH, TEXT, build_schema

_CHANGED_MONTHS_SCHEMA = build_schema(
    site=TEXT, period=TEXT, difference=CHECKSUM_TYPE, job=TEXT, number=LONG
)
_STORED, _PUBLISHED = "stored", "published"


@dataclass(frozen=True)
class Change:
    """One journal write, covering the months in ``table`` or else all posted by ``batches``."""

    number: int
    job: str = ""
    table: str | None = None
    batches: Sequence[str] = ()
    run: str | None = None


def find_changed_months(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the site-months in which any day's rows differ between ``old_df`` and ``new_df``.

    ``difference`` is a signed checksum, so a change and its reversal sum to zero.
    """
    signed_df = union_by_name(
        old_df.withColumn("sign", F.lit(-1)), new_df.withColumn("sign", F.lit(1))
    )
    return (
        signed_df.groupBy(*SITE_MONTH, "business_date", "sign")
        .agg(rows_checksum(*JOURNAL.names).alias("checksum"))
        .groupBy(*SITE_MONTH)
        .agg(
            F.sum(row_hash("checksum").cast(CHECKSUM_TYPE) * F.col("sign")).alias(
                "difference"
            )
        )
        .filter(F.col("difference") != 0)
    )


class ChangeLog:
    """A ledger's changes, numbered from 1. ``get_batch_days`` maps batch IDs to their site-days."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        get_batch_days: Callable[[Collection[str]], DataFrame],
    ):
        self.spark = spark
        self.folder = folder
        self._days_of = get_batch_days
        self._settled_note = f"{folder}/published_up_to"

    @contextmanager
    def recording(
        self,
        job: str,
        months: DataFrame | None = None,
        batches: Sequence[str] = (),
        run: str | None = None,
    ) -> Iterator[None]:
        """Log the ``months`` or ``batches`` the block will write, and mark them stored on success.

        ``months`` is the output of ``find_changed_months``.
        """
        number = self._open_numbers().stop
        change = Change(
            number, job, None if months is None else uuid.uuid4().hex, batches, run
        )
        if months is not None:
            metadata_cols = {"job": F.lit(job), "number": F.lit(number).cast(LONG)}
            months.withColumns(metadata_cols).write.parquet(
                f"{self.folder}/{change.table}"
            )
        filesystem.write_text_file(
            self.spark, self._note(number), json.dumps(asdict(change))
        )
        yield
        filesystem.write_text_file(self.spark, self._note(number, _STORED), "")

    def pending(self) -> list[Change]:
        """Return the unpublished changes, oldest first."""
        numbers = (n for n in self._open_numbers() if not self._has(n, _PUBLISHED))
        entries = {
            n: filesystem.read_text_file(self.spark, self._note(n)) for n in numbers
        }
        # An empty entry means logging was interrupted, so the journal write never started.
        return [
            Change(**json.loads(entry)) if entry else Change(n)
            for n, entry in entries.items()
        ]

    def months(self, changes: Sequence[Change]) -> DataFrame:
        """Return each site-month with a net change and the jobs involved: ``site, period, jobs``.

        Changes that a job made and then reverted are excluded, provided that all its writes
        completed.
        """
        batch_days = self._days_of(
            {batch for change in changes for batch in change.batches}
        )
        batch_dfs = [
            batch_days.filter(F.col("batch_id").isin(*change.batches)).withColumn(
                "job", F.lit(change.job)
            )
            for change in changes
            if change.batches
        ]
        paths = [f"{self.folder}/{change.table}" for change in changes if change.table]
        diff_df = self.spark.read.schema(_CHANGED_MONTHS_SCHEMA).parquet(
            *map(filesystem.literal_glob, paths)
        )
        uncommitted = [
            change.number for change in changes if not self._has(change.number, _STORED)
        ]
        is_diff_unknown = F.isnull("difference") | F.col("number").isin(uncommitted)
        return (
            union_by_name(diff_df, *batch_dfs)
            .groupBy(*SITE_MONTH, "job")
            .agg(
                (F.bool_or(is_diff_unknown) | (F.sum("difference") != 0)).alias(
                    "differs"
                )
            )
            .filter("differs")
            .groupBy(*SITE_MONTH)
            .agg(F.sort_array(F.collect_list("job")).alias("jobs"))
        )

    def mark_published(self, changes: Sequence[Change]) -> None:
        """Mark the changes as published and advance the high-water mark.

        Call this only after all summaries and upload files for their months have been written.
        """
        for change in changes:
            filesystem.write_text_file(
                self.spark, self._note(change.number, _PUBLISHED), ""
            )
        numbers = self._open_numbers()
        if published := list(
            itertools.takewhile(lambda n: self._has(n, _PUBLISHED), numbers)
        ):
            filesystem.write_text_file(
                self.spark, self._settled_note, str(published[-1])
            )

    def _open_numbers(self) -> range:
        """Return the change numbers above the high-water mark, without listing the folder."""
        first = int(filesystem.read_text_file(self.spark, self._settled_note) or 0) + 1
        return range(first, next(n for n in itertools.count(first) if not self._has(n)))

    def _note(self, number: int, suffix: str = "json") -> str:
        return f"{self.folder}/{number}.{suffix}"

    def _has(self, number: int, suffix: str = "json") -> bool:
        return filesystem.exists(self.spark, self._note(number, suffix))
