from datetime import date

import pytest

from tests.support.frames import (
    assert_same_rows,
    make_sales_lines,
    create_df,
    read_folder,
    rows,
    create_sales_df,
)
from tillbook.operators.cleaning import assign_single_batch
from tillbook.operators.posting import Posting
from tillbook.operators.summary import account_summary
from tillbook.plans.map_upkeep import apply_map_edits, recode_journal
from tillbook.reports.audit import audit_stored_entries
from tillbook.schemas import ITEM_MAP, JOURNAL, MAP_EDITS, SITE_MAP
from tillbook.sinks.ledger import Ledger
from tillbook.sources.dataset import Dataset

NIGHTS = [date(2017, 4, day) for day in (6, 7)]


def create_seeded_ledger(spark, root) -> Ledger:
    items_df = create_df(
        spark, ITEM_MAP, [(1, "Cash", "1099"), (5, "Voucher", "2164", "x")]
    )
    return Ledger(spark, str(root), 2).seed(
        items_df, create_df(spark, SITE_MAP, [(1, "007", "07")])
    )


def snapshot_ledger(ledger: Ledger) -> dict:
    tables = ["journal", "summary", "findings", "quarantine", "item_map", "site_map"]
    rows_by_table = {name: rows(getattr(ledger, name).read()) for name in tables}
    return {**rows_by_table, "upload": read_folder(ledger.upload_folder)}


@pytest.fixture(scope="module")
def sales(spark):
    """Return two batches. The second shortens one day, zeroes another and sends a third twice."""
    first, second = ({"received_at": f"{run_date} 23:59:59"} for run_date in NIGHTS)
    return create_sales_df(
        spark,
        make_sales_lines(
            "a", "007", "2017-03-09", ("Voucher", 10), ("Cash", -10), **first
        ),
        make_sales_lines("b", "007", "2017-03-05", ("Zebra", 3), ("Cash", -2), **first),
        make_sales_lines("c", "a/b", "2017-04-05", ("Cash", -1), **first),
        make_sales_lines("d", "007", "2017-03-09", ("Cash", -4), **second),
        make_sales_lines("e", "007", "2017-03-05", ("Cash", 0), **second),
        make_sales_lines("f", "a/b", "2017-04-05", ("Cash", -8), **second),
        make_sales_lines("g", "a/b", "2017-04-05", ("Cash", -9), **second),
        make_sales_lines(
            "h", "007", "2017-04-05", ("Apple", 1), ("Zebra", -1), **second
        ),
    )


def test_multiple_sites_error_lists_all_sites(spark):
    def make_file(name, sites):
        return [
            (name, n, site, "2017-03-05", "Cash", 1) for n, site in enumerate(sites)
        ]

    sales_df = assign_single_batch(
        create_sales_df(
            spark, make_file("few", "SNS"), make_file("many", "abcdefghijkl")
        )
    )
    findings_df = Posting.of(
        sales_df, create_df(spark, ITEM_MAP, []), create_df(spark, SITE_MAP, [])
    ).findings()
    assert rows(findings_df.filter("kind = 'multiple_sites'"), "message") == [
        ("Number of Sites Error: 12 in many: a, b, c, d, e, f, g, h, i, j, k, l",),
        ("Number of Sites Error: 2 in few: N, S",),
    ]


def test_recode_journal_is_idempotent(spark, awkward_dir, ledger):
    data = Dataset(spark, awkward_dir)
    # Orphaned entry: its day has no sales lines, and no other site has rows for that date.
    orphan = ("x", "2001-01", "2001-01-01", 1, None, None, "1", "2164", "Sold", None, 5)
    ledger.seed(*data.maps, data.journal.union(create_df(spark, JOURNAL, [orphan])))
    assert rows(recode_journal(ledger))

    files_before = read_folder(ledger.journal.path)
    assert rows(recode_journal(ledger)) == []
    assert read_folder(ledger.journal.path) == files_before
    assert rows(audit_stored_entries(ledger.read_journal())) == []
    code_columns = ["site_id", "gl_account", "pwc"]
    journals = ledger.read_journal(), data.journal
    assert_same_rows(*[df.filter("leg = 0").drop(*code_columns) for df in journals])


def test_apply_map_edits_is_idempotent(spark, awkward_dir, ledger):
    data = Dataset(spark, awkward_dir)
    apply_map_edits(ledger.seed(data.item_map).item_map, data.map_edits)
    first_run_rows = rows(ledger.item_map.read())
    apply_map_edits(ledger.item_map, data.map_edits)
    assert rows(ledger.item_map.read()) == first_run_rows


def test_deleting_last_item_leaves_map_empty(spark, ledger):
    ledger.seed(create_df(spark, ITEM_MAP, [(1, "A", "4000"), (2, "A", "4001")]))
    apply_map_edits(
        ledger.item_map, create_df(spark, MAP_EDITS, [(1, "2017-01-01", "delete", "A")])
    )
    assert rows(ledger.item_map.read()) == []
