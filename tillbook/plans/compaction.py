"""Compact a growing ledger to keep reads and corrections fast, without changing any rows.

Append-only runs produce small files, which are merged. As the chain grows, each bucket holds more
sites, all of which a correction must rewrite, so buckets are split to limit write amplification.
"""

import functools

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillbook.distributed.threads import run_concurrently
from tillbook.schemas import LONG, TEXT, build_schema
from tillbook.sinks.ledger import Ledger
from tillbook.sinks.table import KeyedTable

_TABLE_METRICS = ("buckets", "files", "bytes", "rows")
REPORT_SCHEMA = build_schema(
    table_name=TEXT,
    **{
        f"{metric}_{phase}": LONG
        for metric in _TABLE_METRICS
        for phase in ("before", "after")
    },
)


def compact_ledger(
    ledger: Ledger, min_buckets: int = 1, sites_per_bucket: int | None = None
) -> DataFrame:
    """Compact small files, split oversized buckets and return before/after stats per table.

    Tables stored by site and month double their bucket count until they have at least
    ``min_buckets``, with at most roughly ``sites_per_bucket`` sites each (by default, the same
    target as a new table). Months are processed one at a time, and each month's rows are verified
    before its backup is deleted. An interrupted job resumes where it stopped, and the ledger stays
    readable throughout. The job is idempotent: a rerun writes nothing.
    """
    ledger.recover()

    def compact_table(name: str, table: KeyedTable) -> tuple:
        before = _collect_table_stats(table)
        num_buckets = before.buckets
        if table in (
            ledger.journal,
            ledger.history,
            ledger.summary,
            ledger.handed_over,
        ):
            target_buckets = before.names / (
                sites_per_bucket or table.layout.names_per_bucket
            )
            while num_buckets < max(min_buckets, target_buckets):
                num_buckets *= 2
        was_split = table.split_buckets(num_buckets)
        was_compacted = table.compact()
        after = _collect_table_stats(table) if was_split or was_compacted else before
        return name, *(
            stats[metric] for metric in _TABLE_METRICS for stats in (before, after)
        )

    non_empty_tables = {
        name: table for name, table in ledger.tables.items() if not table.is_empty()
    }
    jobs = [
        functools.partial(compact_table, name, table)
        for name, table in non_empty_tables.items()
    ]
    return ledger.spark.createDataFrame(
        run_concurrently(ledger.spark, *jobs), REPORT_SCHEMA
    )


def _collect_table_stats(table: KeyedTable) -> Row:
    bucket_key_sketch = F.hll_sketch_agg(table.layout.bucket_by).alias("names")
    grouped_by_file = table.read_with_files().groupBy(
        "file.file_path", "file.file_size"
    )
    return (
        grouped_by_file.agg(
            F.count(table.layout.required).alias("rows"), bucket_key_sketch
        )
        .agg(
            F.lit(table.buckets()).alias("buckets"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("rows").alias("rows"),
            F.hll_sketch_estimate(F.hll_union_agg("names")).alias("names"),
        )
        .first()
    )
