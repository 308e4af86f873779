"""End-to-end test of one site's workbook, drop folder to upload, with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.frames import read_folder, rows, write_folder
from tests.support.workbooks import build_sales_workbook, build_workbook
from tillbook.cli import main
from tillbook.sinks.ledger import Ledger

CARD_SETTLEMENT_ITEM = "Card Settlement - Visa and Mastercard"
LOOKUP_SHEETS = {
    "Base": [
        ["(Item) Name", "GL Account #", "PWC"],
        ["Basic Service", 4000],
        ["Promo Voucher", 2164.0],
        ["Partner Card", "4100", "x"],
        ["Cash", 1099],
        [CARD_SETTLEMENT_ITEM, 1099],
        ["Basic Service", 4999, "x"],
    ],
    "Site": [["Site", "Site_ID"], ["North", 101]],
}
SALES = [
    (5, "Basic Service", 100),
    (5, "Promo Voucher", 25),
    (5, "Partner Card", 33.33),
    (5, "Cash", -58.33),
    (5, CARD_SETTLEMENT_ITEM, -100),
    (5, "Free Sample", 0),
    (5, "Basic Service", None),
    (6, "Promo Voucher", 10),
    (6, "Promo Voucher", -10),
    (6, "Partner Card", 0.02),
    (6, "Mystery Item", 7),
    (6, "Mystery Item", 8),
    (6, "Cash", -2.52),
]
UPLOAD_FILE = b"""\
RECORD,ACCOUNT,ACCNTG DATE,JOURNAL,REF 1,REF 2,DESCRIPTION,DEBIT,CREDIT,ACCRUAL OR CASH
GLT,101-4000.000,3/5/17,10,,,Basic Service,0.00,100.00,1
GLT,101-2164.000,3/5/17,10,,,Promo Voucher,0.00,25.00,1
GLT,101-4100.000,3/5/17,10,,,Partner Card,0.00,33.33,1
GLT,101-1099.000,3/5/17,10,,,Cash,58.33,0.00,1
GLT,101-1099.000,3/5/17,10,,,Card Settlement - Visa and Mas,100.00,0.00,1
GLT,101-2164.000,3/5/17,10,,,GSR B1G1 Sold,0.00,25.00,1
GLT,101-2165.000,3/5/17,10,,,GSR B1G1 Sold Dscnt,25.00,0.00,1
GLT,101-1201.000,3/5/17,10,,,Accounts Receivable,0.00,6.67,1
GLT,101-2163.000,3/5/17,10,,,GSR PC - Discount,0.00,26.66,1
GLT,101-2162.000,3/5/17,10,,,GSR PC - Dscnt,33.33,0.00,1
GLT,101-2164.000,3/6/17,10,,,Promo Voucher,0.00,10.00,1
GLT,101-2164.000,3/6/17,10,,,Promo Voucher,10.00,0.00,1
GLT,101-4100.000,3/6/17,10,,,Partner Card,0.00,0.02,1
GLT,,3/6/17,10,,,Mystery Item,0.00,7.00,1
GLT,,3/6/17,10,,,Mystery Item,0.00,8.00,1
GLT,101-1099.000,3/6/17,10,,,Cash,2.52,0.00,1
GLT,101-1201.000,3/6/17,10,,,Accounts Receivable,0.00,0.00,1
GLT,101-2163.000,3/6/17,10,,,GSR PC - Discount,0.00,0.02,1
GLT,101-2162.000,3/6/17,10,,,GSR PC - Dscnt,0.02,0.00,1
"""


@pytest.fixture(scope="module")
def posted_twice(spark, tmp_path_factory) -> Ledger:
    """Return the ledger after loading the maps and posting the same folder twice."""
    root = tmp_path_factory.mktemp("example")
    lines = [
        ["North", datetime(2017, 3, day, 8 + hour), item, amount]
        for hour, (day, item, amount) in enumerate(SALES)
    ]
    workbook = build_sales_workbook(*lines)
    drop_dir = write_folder(
        root / "drop",
        {"North-3-2017.xlsx": workbook, "Cut-3-2017.xlsx": workbook[:200]},
    )
    lookup_dir = write_folder(
        root / "lookups", {"codes.xlsx": build_workbook(LOOKUP_SHEETS)}
    )
    main(
        [
            "load-maps",
            lookup_dir,
            "--ledger",
            str(root / "ledger"),
            "--batch-id",
            "maps",
        ]
    )
    for _ in range(2):
        main(
            [
                "post-folder",
                drop_dir,
                "--ledger",
                str(root / "ledger"),
                "--batch-id",
                "march",
            ]
        )
    return Ledger(spark, str(root / "ledger"))


def test_upload_file_has_expected_name_and_content(posted_twice):
    ((name, content),) = read_folder(posted_twice.upload_folder).items()
    assert name.startswith("2017-03/Sales Entry - North - 2017-03") and name.endswith(
        ".csv"
    )
    assert content == UPLOAD_FILE


def test_summary_has_expected_totals(posted_twice):
    assert rows(
        posted_twice.summary.read(), "row_pos", "section", "label", "amount"
    ) == [
        (1, 1, "101-1201.000", Decimal("6.67")),
        (2, 1, "101-2162.000", Decimal("-33.35")),
        (3, 1, "101-2163.000", Decimal("26.68")),
        (4, 1, "101-2164.000", 50),
        (5, 1, "101-2165.000", -25),
        (6, 1, "101-4000.000", 100),
        (7, 1, "101-4100.000", Decimal("33.35")),
        (8, 2, CARD_SETTLEMENT_ITEM, -100),
        (9, 2, "Cash", Decimal("-60.85")),
    ]


def test_findings_report_unbalanced_day_and_unmapped_item(posted_twice):
    assert rows(
        posted_twice.findings.read(), "batch_id", "kind", "business_date", "message"
    ) == [
        ("march", "unbalanced_day", date(2017, 3, 6), "3-6-17 - off by $12.50"),
        ("march", "unmapped_item", None, "No account for Mystery Item"),
    ]


def test_truncated_workbook_is_rejected_as_unreadable(posted_twice):
    rejected_df = posted_twice.rejected_files.read()
    assert rows(rejected_df, "file_path", "status") == [
        ("Cut-3-2017.xlsx", "unreadable")
    ]


def test_only_unmapped_items_with_sales_are_added_to_map(posted_twice):
    assert rows(posted_twice.item_map.read())[6:] == [(7, "Mystery Item", "-", None)]
    assert rows(posted_twice.site_map.read()) == [(1, "North", "101")]
