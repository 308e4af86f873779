"""Tests for nightly batches that are posted late or rerun."""

from datetime import date, datetime

import pytest

from tests.support.frames import make_sales_lines, create_df, rows, create_sales_df
from tillbook.cli import main
from tillbook.operators.versions import build_audit_trail, get_day_owners, journal_as_of
from tillbook.plans.rollback import withdraw_batches
from tillbook.schemas import ITEM_MAP, SITE_MAP
from tillbook.sinks.ledger import HISTORY_LAYOUT, JOURNAL_LAYOUT, Ledger

EARLY, MIDDLE, LATE = (date(2017, 3, day) for day in (6, 7, 9))


@pytest.fixture(scope="module")
def sales(spark):
    """Return one day of sales, corrected twice for North and sent once for South."""
    deliveries = [
        ("North", EARLY, 10),
        ("South", EARLY, 1),
        ("North", MIDDLE, 50),
        ("North", LATE, 99),
    ]
    files = [
        make_sales_lines(
            str(amount), site, "2017-03-05", ("Wash", amount), received_at=str(run_date)
        )
        for site, run_date, amount in deliveries
    ]
    return create_sales_df(spark, *files)


def create_seeded_ledger(spark, root) -> Ledger:
    sites_df = create_df(spark, SITE_MAP, [(1, "North", "1"), (2, "South", "2")])
    return Ledger(spark, str(root), 2).seed(
        create_df(spark, ITEM_MAP, [(1, "Wash", "4000")]), sites_df
    )


def collect_version_history(ledger: Ledger) -> list[tuple]:
    audit_df = build_audit_trail(ledger.journal.read(), ledger.history.read()).filter(
        "site = 'North'"
    )
    return rows(audit_df, "version", "credit", "in_force")


def test_open_from_date_depends_on_owning_batch_type(spark):
    def create_versions_df(*records: tuple):
        columns = ("site", "batch_id", "received_at", "is_withdrawn")
        return create_df(
            spark,
            HISTORY_LAYOUT.schema,
            [dict(zip(columns, r)) | common for r in records],
        )

    common = {"business_date": "2017-03-05"}
    noon = datetime(2017, 3, 9, 12)
    current = [
        ("opening", None),
        ("night", f"nightly-{MIDDLE}"),
        ("streamed", "stream-1", noon),
    ]
    current += [("first by hand", "fix"), ("corrected", "fix")]
    replaced = [
        ("corrected", f"nightly-{day}", None, day == LATE) for day in (EARLY, LATE)
    ]
    assert rows(
        get_day_owners(create_versions_df(*current), create_versions_df(*replaced)),
        "site",
        "open_from",
    ) == [
        ("corrected", MIDDLE),
        ("first by hand", None),
        ("night", MIDDLE),
        ("streamed", LATE),
    ]


@pytest.mark.parametrize(
    ("last_night", "amounts"),
    [
        (date(2017, 3, 5), [1]),
        (EARLY, [2, 10, 20, 31]),
        (MIDDLE, [2, 10, 21, 31]),
        (LATE, [3, 10, 21, 31, 40]),
    ],
)
def test_journal_as_of_returns_one_point_in_time_version_per_day(
    spark, last_night, amounts
):
    def create_versions_df(layout, *records: tuple):
        columns = ("site", "amount", "batch_id", "is_withdrawn", "received_at")
        common = {"business_date": "2017-03-05", "replaced_at": datetime(2017, 4, 1)}
        return create_df(
            spark, layout.schema, [dict(zip(columns, r)) | common for r in records]
        )

    early, middle, late = (f"nightly-{run_date}" for run_date in (EARLY, MIDDLE, LATE))
    journal_df = create_versions_df(
        JOURNAL_LAYOUT,
        ("corrected", 3, late),
        ("restored", 10, early),
        ("streamed", 21, "stream-1", None, f"{MIDDLE} 23:59"),
        ("by hand", 31, "fix"),
        ("new", 40, late),
    )
    history_df = create_versions_df(
        HISTORY_LAYOUT,
        ("corrected", 1, None, False),
        ("corrected", 2, early, False),
        ("restored", 10, early, False),
        ("restored", 11, middle, True),
        ("streamed", 20, early, False),
        ("by hand", 30, early, False),
    )
    assert rows(journal_as_of(journal_df, history_df, last_night), "amount") == [
        (x,) for x in amounts
    ]
