"""Post till sales to a general-ledger journal, and report on both."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.operators.cleaning import assign_nightly_batches, project_sales
from tillbook.operators.control_totals import reconcile_batches
from tillbook.operators.versions import build_audit_trail, journal_as_of
from tillbook.plans import (
    compaction,
    handover,
    intake,
    map_upkeep,
    posting,
    refresh,
    rollback,
)
from tillbook.queries.catalog import get_query_registry
from tillbook.rules import DEFAULT_RULES, PostingRules
from tillbook.session import build_session
from tillbook.sinks.ledger import Ledger
from tillbook.sinks.upload_files import write_upload_files
from tillbook.sources.folder import Folder, sales_drop_folder
from tillbook.streaming.intake import WorkbookIntake

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    args.run(build_session(), args)


def load_maps(spark: SparkSession, args: Arguments) -> None:
    """Make a folder of lookup workbooks the ledger's item and site maps."""
    intake.load_lookup_workbooks(
        _get_workbook_folder(args), _open_ledger(spark, args), args.batch_id
    )


def merge_maps(spark: SparkSession, args: Arguments) -> None:
    """Take over missing codes from regional lookup workbooks, and tell what became of each name."""
    folder = _get_workbook_folder(args)
    ledger = _open_ledger(spark, args)
    _write_or_show(
        map_upkeep.merge_lookup_books(folder, ledger, args.batch_id, args.rules), args
    )


def post_folder(spark: SparkSession, args: Arguments) -> None:
    """Post a folder of sales workbooks as one batch."""
    folder = sales_drop_folder(args.source, args.suffix)
    posting.post_workbook_folder(
        folder, _open_ledger(spark, args), args.batch_id, **_get_run_options(args)
    )


def post_csv(spark: SparkSession, args: Arguments) -> None:
    """Post a folder of CSV exports as one batch."""
    folder = Folder(args.source, args.suffix)
    posting.post_csv_folder(
        folder, _open_ledger(spark, args), args.batch_id, **_get_run_options(args)
    )


def post_lines(spark: SparkSession, args: Arguments) -> None:
    """Post a Parquet table of sales lines as one batch."""
    sales = project_sales(spark.read.parquet(args.source))
    posting.post_sales(
        sales, _open_ledger(spark, args), args.batch_id, **_get_run_options(args)
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Post a Parquet table of sales lines as one batch per night of arrival."""
    sales = spark.read.schema(schemas.SALES_LINES).parquet(args.source)
    ledger = _open_ledger(spark, args)
    posting.post_nightly_batches(
        sales, ledger, args.first, args.last, **_get_run_options(args)
    )


def check_backfill(spark: SparkSession, args: Arguments) -> None:
    """Tell for each backfilled night whether the ledger still holds exactly the delivered lines."""
    sales = spark.read.schema(schemas.SALES_LINES).parquet(args.source)
    ledger = _open_ledger(spark, args)
    stored = (
        table.read() for table in (ledger.journal, ledger.history, ledger.quarantine)
    )
    _write_or_show(
        reconcile_batches(
            assign_nightly_batches(sales, args.first, args.last), *stored
        ),
        args,
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Write the upload files of some stored months again."""
    ledger = _open_ledger(spark, args)
    ledger.failed_proofs.require_none()
    months = ledger.journal.read_partitions(args.periods)
    write_upload_files(months, ledger.upload_folder, args.rules.upload)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Write the summaries and upload files of the months that jobs have changed, and list them."""
    _write_or_show(
        refresh.publish_changed_months(_open_ledger(spark, args), args.rules), args
    )


def check_uploads(spark: SparkSession, args: Arguments) -> None:
    """List the site-months whose upload file does not equal the journal."""
    ledger = _open_ledger(spark, args)
    _write_or_show(
        refresh.check_upload_files(ledger, args.rules, periods=args.periods), args
    )


def refresh_uploads(spark: SparkSession, args: Arguments) -> None:
    """Renew the upload files and summaries that do not equal the journal, and list them."""
    ledger = _open_ledger(spark, args)
    periods = args.periods
    _write_or_show(
        refresh.refresh_upload_files(
            ledger, args.batch_id, args.rules, periods=periods
        ),
        args,
    )


def roll_back(spark: SparkSession, args: Arguments) -> None:
    """Withdraw a range of backfilled nights, and tell what became of the days that they posted."""
    args.batch_ids = rollback.list_nightly_batches(
        _open_ledger(spark, args), *args.nights
    )
    withdraw(spark, args)


def withdraw(spark: SparkSession, args: Arguments) -> None:
    """Withdraw batches by their ids, and tell what became of the days that they posted."""
    ledger = _open_ledger(spark, args)
    if args.dry_run:
        _write_or_show(rollback.preview_withdrawal(ledger, args.batch_ids), args)
    else:
        _write_or_show(
            rollback.withdraw_batches(ledger, args.batch_ids, args.rules), args
        )


def history(spark: SparkSession, args: Arguments) -> None:
    """List every version of the days of some months, and tell which one is in force."""
    ledger = _open_ledger(spark, args)
    stored = (
        table.read_partitions(args.periods)
        for table in (ledger.journal, ledger.history)
    )
    _write_or_show(build_audit_trail(*stored), args)


def as_of(spark: SparkSession, args: Arguments) -> None:
    """Give the journal of some months as an earlier night left it."""
    ledger = _open_ledger(spark, args)
    stored = (
        table.read_partitions(args.periods)
        for table in (ledger.journal, ledger.history)
    )
    _write_or_show(journal_as_of(*stored, args.night), args)


def hand_over(spark: SparkSession, args: Arguments) -> None:
    """Export just what the general ledger does not yet have of some months, and list the files."""
    ledger = _open_ledger(spark, args)
    if args.dry_run:
        _write_or_show(handover.get_pending_amendments(ledger, args.periods), args)
    else:
        _write_or_show(
            handover.export_handover(
                ledger, args.handover_id, args.periods, args.rules
            ),
            args,
        )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the ledger's small files, and split the buckets that hold too many sites."""
    ledger = _open_ledger(spark, args)
    _write_or_show(
        compaction.compact_ledger(ledger, args.buckets or 1, args.sites_per_bucket),
        args,
    )


def convert_months(spark: SparkSession, args: Arguments) -> None:
    """Turn a folder of month workbooks into upload files."""
    intake.export_month_workbooks(
        _get_workbook_folder(args), _open_ledger(spark, args), args.batch_id
    )


def import_months(spark: SparkSession, args: Arguments) -> None:
    """Carry a folder of month workbooks over into the journal."""
    intake.import_month_workbooks(
        _get_workbook_folder(args), _open_ledger(spark, args), args.batch_id, args.rules
    )


def apply_edits(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet table of edits into the ledger's item map."""
    edits = spark.read.schema(schemas.MAP_EDITS).parquet(args.source)
    map_upkeep.apply_map_edits(_open_ledger(spark, args).item_map, edits)


def recode(spark: SparkSession, args: Arguments) -> None:
    """Repost the stored journal under today's maps, and give the reclassifications."""
    _write_or_show(
        map_upkeep.recode_journal(_open_ledger(spark, args), args.rules), args
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Decode the new workbooks of a folder into the ledger's table of sales lines."""
    job = WorkbookIntake(spark, args.ledger)
    job.start(
        sales_drop_folder(args.source, args.suffix), args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of Parquet tables."""
    _write_or_show(get_query_registry()[args.name](spark, args.data_dir), args)


def _open_ledger(spark: SparkSession, args: Arguments) -> Ledger:
    given = ((args.item_map, schemas.ITEM_MAP), (args.site_map, schemas.SITE_MAP))
    maps = [
        spark.read.schema(schema).parquet(path) if path else None
        for path, schema in given
    ]
    return Ledger(spark, args.ledger, args.buckets).seed(*maps)


def _get_workbook_folder(args: Arguments) -> Folder:
    return Folder(args.source, args.suffix, skip_lock_files=True)


def _get_run_options(args: Arguments) -> dict:
    return {"rules": args.rules, "stop_after": args.stop_after, "resume": args.resume}


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _read_rules(path: str) -> PostingRules:
    return PostingRules.from_json(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "source": {"help": "the folder or table to read"},
        "periods": {"nargs": "+", "help": "months, like 2017-03"},
        "batch_ids": {
            "nargs": "+",
            "help": "the ids under which the batches were posted",
        },
        "name": {
            "choices": get_query_registry(),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "data_dir": {
            "help": "the folder with sales_lines.parquet and the other tables"
        },
        "--ledger": {"required": True, "help": "the folder that holds all outputs"},
        "--item-map": {"help": "a Parquet item map for a ledger that has none yet"},
        "--site-map": {"help": "a Parquet site map for a ledger that has none yet"},
        "--buckets": {
            "type": int,
            "help": "site buckets per day, for a new or compacted ledger",
        },
        "--sites-per-bucket": {
            "type": int,
            "help": "split the buckets that hold more sites",
        },
        "--periods": {"nargs": "+", "help": "look only at these months, like 2017-03"},
        "--batch-id": {
            "required": True,
            "help": "names the findings; reusing one replaces them",
        },
        "--suffix": {
            "help": "read only the files whose names end so (default: %(default)s)"
        },
        "--rules": {
            "type": _read_rules,
            "default": DEFAULT_RULES,
            "help": "a JSON file of rules",
        },
        "--stop-after": {
            "choices": posting.STEPS,
            "help": "end the run after this write",
        },
        "--resume": {"action": "store_true", "help": "finish a stopped or failed run"},
        "--first": {"type": date.fromisoformat, "help": "the first night to take"},
        "--last": {"type": date.fromisoformat, "help": "the last night to take"},
        "--night": {
            "required": True,
            "type": date.fromisoformat,
            "help": "the last night taken",
        },
        "--handover-id": {"required": True, "help": "names the folder of the files"},
        "--nights": {
            "required": True,
            "nargs": 2,
            "type": date.fromisoformat,
            "metavar": ("FIRST", "LAST"),
            "help": "the nights to withdraw",
        },
        "--dry-run": {"action": "store_true", "help": "only show what would change"},
        "--every": {"help": "keep watching at this interval, like '5 minutes'"},
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing it"
        },
    }
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, Arguments], None], *names: str, **defaults: str
    ) -> None:
        summary = inspect.getdoc(run)
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=summary, description=summary
        )
        for name in names:
            command.add_argument(name, **options[name])
        command.set_defaults(run=run, **defaults)

    ledger = ("--ledger", "--item-map", "--site-map", "--buckets")
    run = ("--rules", "--stop-after", "--resume")
    report = ("--rules", "--output")
    add(load_maps, "source", *ledger, "--batch-id", "--suffix", suffix=".xlsx")
    add(
        merge_maps, "source", *ledger, "--batch-id", "--suffix", *report, suffix=".xlsx"
    )
    add(post_folder, "source", *ledger, "--batch-id", "--suffix", *run, suffix=".xlsx")
    add(post_csv, "source", *ledger, "--batch-id", "--suffix", *run, suffix=".csv")
    add(post_lines, "source", *ledger, "--batch-id", *run)
    add(backfill, "source", *ledger, "--first", "--last", *run)
    add(check_backfill, "source", *ledger, "--first", "--last", "--output")
    add(export, "periods", *ledger, "--rules")
    add(publish, *ledger, *report)
    add(check_uploads, *ledger, "--periods", *report)
    add(refresh_uploads, *ledger, "--batch-id", "--periods", *report)
    add(roll_back, *ledger, "--nights", "--dry-run", *report)
    add(withdraw, "batch_ids", *ledger, "--dry-run", *report)
    add(history, "periods", *ledger, "--output")
    add(as_of, "periods", *ledger, "--night", "--output")
    add(hand_over, "periods", *ledger, "--handover-id", "--dry-run", *report)
    add(compact, *ledger, "--sites-per-bucket", "--output")
    add(convert_months, "source", *ledger, "--batch-id", "--suffix", suffix=".xlsx")
    add(
        import_months,
        "source",
        *ledger,
        "--batch-id",
        "--suffix",
        "--rules",
        suffix=".xlsx"
    )
    add(apply_edits, "source", *ledger)
    add(recode, *ledger, *report)
    add(watch, "source", "--ledger", "--suffix", "--every", suffix=".xlsx")
    add(query, "name", "data_dir", "--output")
    return parser
