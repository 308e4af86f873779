import pytest
from pyspark.sql import functions as F

from tests.support.frames import (
    assert_same_rows,
    make_sales_lines,
    create_df,
    rows,
    create_sales_df,
)
from tillbook.distributed.joins import union_by_name
from tillbook.operators.findings import reconcile_days
from tillbook.reports.corrections import propose_correcting_entries
from tillbook.schemas import ITEM_MAP, JOURNAL, SITE_MAP
from tillbook.sources.dataset import Dataset

DAY = "2017-03-05"
WASH = ("Wash", 70)
WAX = ("Wax", 30)
CASH = ("Cash", -100)
ITEM_ROWS = [(1, "Wash", "4000"), (2, "Wax", "4010"), (3, "Cash", "1099")]
STORED_WAX = ("lost", "2017-03", DAY, 0, "old", 2, "1", "4010", "Wax", None, 30)


def test_classifies_each_injected_error_and_corrects_the_right_account(spark):
    def make_file(site, *sales, day=DAY, **options):
        return make_sales_lines(site, site, day, *sales, **options)

    sales_df = create_sales_df(
        spark,
        make_file("balanced", WASH, WAX, CASH),
        make_file("clock", WASH, CASH)
        + make_file("clock", WAX, day="1999-12-31", first_line=3),
        make_file("copied", WASH, WAX, WAX, CASH),
        make_sales_lines("copy", "copied", DAY, WASH, WAX, WAX, CASH),
        make_file("lost", WASH, CASH),
        make_file("midnight", WASH, CASH)
        + make_file("midnight", WAX, day="2017-03-06", first_line=3),
        make_sales_lines(
            "next", "midnight", "2017-03-06", WASH, ("Wax", 5), ("Cash", -75)
        ),
        make_file("mystery", WASH, ("Cash", -11)),
        make_file("resent", WAX),
        make_sales_lines(
            "again", "resent", DAY, WASH, WAX, CASH, received_at="2017-05-01"
        ),
        make_file("short", WASH, WAX, ("Cash", -95)),
        make_file("sign", WASH, ("Wax", -30), CASH),
        make_file("stray", WASH, WAX, ("Cash", -70)),
        make_file("twice", WASH, WAX, WAX, CASH),
        make_file("undated", WASH, CASH)
        + make_file("undated", WAX, day=None, first_line=3),
    )
    items_df = create_df(spark, ITEM_MAP, ITEM_ROWS)
    journal_df = create_df(spark, JOURNAL, [STORED_WAX])
    drafts_df = propose_correcting_entries(
        sales_df, items_df, create_df(spark, SITE_MAP, []), journal_df
    )
    assert rows(drafts_df, "site", "cause", "gl_account", "debit", "credit") == [
        ("clock", "misplaced_sales", "4010", 0, 30),
        ("clock", "misplaced_sales", "4010", 30, 0),
        ("copied", "keyed_twice", "4010", 30, 0),
        ("copied", "resent_day", "1099", 0, 100),
        ("copied", "resent_day", "4000", 70, 0),
        ("copied", "resent_day", "4010", 60, 0),
        ("lost", "lost_line", "4010", 0, 30),
        ("midnight", "misplaced_sales", "4010", 0, 30),
        ("midnight", "misplaced_sales", "4010", 30, 0),
        ("mystery", "unexplained", "9999", 59, 0),
        ("resent", "resent_day", "4010", 30, 0),
        ("short", "till_difference", "6900", 5, 0),
        ("sign", "wrong_sign", "4010", 0, 60),
        ("stray", "stray_line", "4010", 30, 0),
        ("twice", "keyed_twice", "4010", 30, 0),
        ("undated", "unplaced_line", "4010", 0, 30),
    ]


def collect_drafts(spark, *files) -> list[tuple]:
    maps = create_df(spark, ITEM_MAP, ITEM_ROWS), create_df(spark, SITE_MAP, [])
    sales_df = create_sales_df(spark, *files)
    journal_df = create_df(spark, JOURNAL, [])
    drafts_df = propose_correcting_entries(sales_df, *maps, journal_df)
    return rows(
        drafts_df,
        F.dayofmonth("business_date"),
        "cause",
        "source_file",
        "debit",
        "credit",
    )


def test_late_file_with_sale_after_midnight_does_not_supersede_next_day(spark):
    late = {"received_at": "2017-05-01"}
    assert collect_drafts(
        spark,
        make_sales_lines("5th", "North", DAY, WASH, CASH, **late),
        make_sales_lines("5th", "North", "2017-03-06 00:10", WAX, first_line=3, **late),
        make_sales_lines("6th", "North", "2017-03-06", WASH, WAX, CASH),
    ) == [(5, "misplaced_sales", "5th", 0, 30), (6, "misplaced_sales", "5th", 30, 0)]


def test_paid_sale_after_midnight_does_not_supersede_next_day(spark):
    late = {"received_at": "2017-05-01"}
    assert collect_drafts(
        spark,
        make_sales_lines("5th", "North", DAY, WASH, WAX, CASH, **late),
        make_sales_lines(
            "5th", "North", "2017-03-06 00:10", WAX, ("Cash", -30), first_line=4, **late
        ),
        make_sales_lines("6th", "North", "2017-03-06", WASH, WAX, ("Cash", -99)),
    ) == [(6, "till_difference", None, 1, 0)]


def test_much_shorter_resend_in_multi_day_file_supersedes_original(spark):
    late = {"received_at": "2017-05-01"}
    assert collect_drafts(
        spark,
        make_sales_lines("first", "North", DAY, *[WASH] * 20, CASH),
        make_sales_lines(
            "week", "North", "2017-03-04", *[WASH, WAX, CASH] * 10, **late
        ),
        make_sales_lines(
            "week", "North", DAY, WAX, ("Cash", -30), first_line=31, **late
        ),
    ) == [(5, "resent_day", "first", 0, 100), (5, "resent_day", "first", 1400, 0)]


def test_duplicate_file_reversal_includes_sale_after_midnight(spark):
    def make_file(name):
        after_midnight = make_sales_lines(
            name, "North", "2017-03-06 00:10", WAX, first_line=3
        )
        return make_sales_lines(name, "North", DAY, WASH, CASH) + after_midnight

    assert collect_drafts(spark, make_file("a"), make_file("b"))[-2:] == [
        (6, "misplaced_sales", "b", 30, 0),
        (6, "resent_day", "a", 30, 0),
    ]


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_drafts_fix_all_unbalanced_days_and_skip_balanced_days(
    spark, data_root, awkward_dir, dataset
):
    data = Dataset(
        spark, awkward_dir if dataset == "awkward" else str(data_root / "sf0.01")
    )
    drafts_df = propose_correcting_entries(data.sales, *data.maps, data.journal)
    correction_lines_df = drafts_df.select(
        "site",
        F.col("business_date").cast("timestamp_ntz").alias("end_date"),
        (F.col("credit") - F.col("debit")).alias("amount"),
    )
    assert rows(reconcile_days(union_by_name(data.sales, correction_lines_df))) == []
    corrected_days_df = drafts_df.select("site", "business_date", "off_by").distinct()
    assert_same_rows(corrected_days_df, reconcile_days(data.sales).drop("message"))
