"""Lookup workbooks and month workbooks. The faulty ones are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tests.support import by_hand
from tests.support.frames import assert_same_rows, rows
from tillbook.operators.upload import format_upload_rows
from tillbook.plans.map_upkeep import recode_journal
from tillbook.queries import files as queries
from tillbook.reports.audit import audit_stored_entries
from tillbook.schemas import ITEM_MAP, JOURNAL, SITE_MAP, UPLOAD_HEADERS
from tillbook.sources.dataset import Dataset

HEADERS = list(UPLOAD_HEADERS.values())


def upload_row(
    description, debit=0, credit=0, day="5/9/17", account="101-4000.000"
) -> list:
    return ["GLT", account, day, 10, None, None, description, debit, credit, 1]


def offset_entry(amount, **options) -> list[list]:
    return [
        upload_row("GSR B1G1 Sold", credit=amount, account="101-2164.000", **options),
        upload_row("GSR B1G1 Sold Dscnt", debit=amount, account=None, **options),
    ]


def split_entry(amount, **options) -> list[list]:
    return [
        upload_row(
            "Accounts Receivable",
            credit=0.2 * amount,
            account="101-1201.000",
            **options
        ),
        upload_row(
            "GSR PC - Discount", credit=0.8 * amount, account="101-2163.000", **options
        ),
        upload_row("GSR PC - Dscnt", debit=amount, account="101-2162.000", **options),
    ]


def reported_days(ledger) -> list[tuple]:
    return rows(ledger.findings.read(), "kind", F.day("business_date"))


def test_imported_sample_round_trips_passes_audit_and_keeps_accounts_after_recoding(
    spark, data_root, ledger
):
    data_dir = str(data_root / "sf0.01")
    workbooks = by_hand.read_archived_files(data_dir, "month_books")
    expected = [
        row for workbook in workbooks.items() for row in by_hand.month_rows(*workbook)
    ]
    journal_df = queries.import_month_workbooks(spark, data_dir)
    upload_df = format_upload_rows(journal_df, keep=["source_file", "line_no"])
    upload_df = upload_df.replace("", None, ["ref_1", "ref_2"])
    assert_same_rows(
        upload_df.drop("source_file", "line_no"), [row[3:] for row in expected]
    )
    assert set(rows(upload_df.dropna(subset="line_no"))) <= {
        row[:2] + row[3:] for row in expected
    }
    assert rows(audit_stored_entries(journal_df)) == []

    def count_legs_and_accounts(df):
        return rows(df.agg(F.count_if(F.col("leg") >= 3), F.count("gl_account")))[0]

    recode_journal(ledger.seed(*Dataset(spark, data_dir).maps, journal_df))
    before = count_legs_and_accounts(journal_df)
    after = count_legs_and_accounts(ledger.read_journal())
    assert after[0] == before[0] > 0 and after[1] >= before[1]


@pytest.mark.parametrize(
    ("query", "archive", "read"),
    [
        (queries.scan_mapping_workbook, "lookup_books", by_hand.mapping_entries),
        (queries.export_month_workbooks, "month_books", by_hand.month_rows),
    ],
)
def test_sample_workbook_rows_match_reference_reader(
    spark, data_root, query, archive, read
):
    data_dir = str(data_root / "sf0.01")
    workbooks = by_hand.read_archived_files(data_dir, archive)
    assert_same_rows(
        query(spark, data_dir), [row for wb in workbooks.items() for row in read(*wb)]
    )
