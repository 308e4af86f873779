"""Maintenance jobs for the stored mapping tables and the journal coded from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.scratch import materialize, materialize_result, scratch_scope
from tillbook.distributed.threads import run_concurrently
from tillbook.operators import map_merge
from tillbook.operators.map_edits import DELETE, build_upsert_rows, last_edits
from tillbook.operators.mapping import ITEMS, SITES, MapSpec, build_placeholder_rows
from tillbook.operators.recoding import Recoding
from tillbook.rules import DEFAULT_RULES, PostingRules
from tillbook.schemas import SITE_DAY
from tillbook.sinks.ledger import Ledger
from tillbook.sinks.table import KeyedTable
from tillbook.sources.folder import Folder, read_files
from tillbook.sources.mapping_workbooks import scan_mapping_workbooks

RECODE_JOB = "recode"
MAX_MAP_FILES = 8


def register_names(
    table: KeyedTable, kind: MapSpec, df: DataFrame, first_seen: str | None = None
) -> None:
    """Append placeholders for names in ``df`` missing from the map, for bookkeepers to code.

    Each run with new names adds a small file. Above ``MAX_MAP_FILES``, small files are compacted.
    """
    table.recover()
    with scratch_scope(table.spark):
        table.append(build_placeholder_rows(df, table.read(), kind, first_seen))
    if len(table.read().inputFiles()) > MAX_MAP_FILES:
        table.compact()


def apply_map_edits(item_map: KeyedTable, edits: DataFrame) -> None:
    """Apply the edit log's upserts and deletes to the item map. Idempotent."""
    item_map.recover()
    with scratch_scope(item_map.spark):
        latest_edits = materialize(last_edits(edits))
        deletes = latest_edits.filter(F.col("edit_kind") == DELETE)
        item_map.replace(
            build_upsert_rows(item_map.read(), latest_edits), dropped=deletes
        )


def merge_lookup_books(
    folder: Folder, ledger: Ledger, batch_id: str, rules: PostingRules = DEFAULT_RULES
) -> DataFrame:
    """Merge missing codes into the maps from regional lookup workbooks, where the workbooks agree.

    Returns each name coded in a workbook, with its ``book_count``, its ``outcome`` and the map's
    ``row_no, code, pwc`` after the merge. An already coded name is ``confirmed`` or ``overruled``;
    any other is ``disputed``, ``filled`` or ``added``. Proposals for disputed and overruled names
    are written to the ledger's ``map_conflicts``, and invalid sheets to its ``rejected_files``,
    both under ``batch_id``. Rerunning the merge leaves both maps unchanged.
    """
    spark, split_flag = ledger.spark, rules.split.flag
    ledger.recover()

    def read_effective_mappings() -> DataFrame:
        return map_merge.get_effective_rows(
            ledger.item_map.read(), ledger.site_map.read()
        )

    def upsert_mappings(table: KeyedTable, kind: MapSpec, decisions: DataFrame) -> None:
        merged_rows = materialize(
            map_merge.build_merged_rows(table.read(), kind, decisions)
        )
        if not merged_rows.isEmpty():
            table.replace(merged_rows, keys=merged_rows)

    def merge_workbooks() -> DataFrame:
        scan = scan_mapping_workbooks(read_files(spark, folder))
        proposals = materialize(map_merge.extract_proposals(scan.entries, split_flag))
        decisions = materialize(
            map_merge.resolve_proposals(
                proposals, read_effective_mappings(), split_flag
            )
        )
        conflicts = map_merge.find_conflicts(proposals, decisions)
        run_concurrently(
            spark,
            lambda: upsert_mappings(ledger.item_map, ITEMS, decisions),
            lambda: upsert_mappings(ledger.site_map, SITES, decisions),
            lambda: ledger.map_conflicts.store(conflicts, batch_id),
            lambda: ledger.rejected_files.store(scan.rejected, batch_id),
        )
        outcomes = decisions.select(*map_merge.LOOKUP_KEY, "book_count", "outcome")
        return outcomes.join(
            read_effective_mappings(), list(map_merge.LOOKUP_KEY), "left"
        )

    return materialize_result(spark, merge_workbooks)


def recode_journal(ledger: Ledger, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """Repost the stored journal using the ledger's current maps, and return the reclassifications.

    Only changed site-days are replaced. Upload files are not rewritten: a general ledger that has
    already imported those months must post the reclassifications instead. For months it has not
    imported yet, ``publish_changed_months`` refreshes the files.
    """
    spark = ledger.spark
    ledger.recover()
    maps = ledger.item_map.read(), ledger.site_map.read()
    recoding = Recoding.of(ledger.journal.read(), *maps, rules)
    reclassifications, changed_days = run_concurrently(
        spark,
        lambda: materialize(recoding.reclassifications()),
        lambda: materialize(recoding.changed_days()),
    )
    with scratch_scope(spark):
        recoded_rows = lookup_join(
            recoding.journal(), changed_days.select(*SITE_DAY), SITE_DAY, "semi"
        )
        empty_days = changed_days.filter(~F.col("has_rows"))
        ledger.store_days(
            RECODE_JOB,
            recoded_rows,
            changed_days.filter("has_rows"),
            dropped=empty_days,
        )
    return reclassifications
