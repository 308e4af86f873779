"""Test each report against hand-calculated cases and check invariants on the edge-case dataset."""

import itertools
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.frames import (
    assert_same_rows,
    make_sales_lines,
    create_df,
    rows,
    create_sales_df,
)
from tillbook.operators.cleaning import select_valid_lines
from tillbook.operators.findings import reconcile_days
from tillbook.operators.journal import build_journal
from tillbook.operators.map_edits import code_lines_as_of
from tillbook.reports.audit import monetary_unit_sample
from tillbook.reports.balancing import find_unbalanced_streaks
from tillbook.reports.closing import (
    correction_deltas,
    month_close_status,
    summary_tie_out,
)
from tillbook.reports.deliveries import file_control_totals, find_missing_site_days
from tillbook.reports.profiles import find_outlier_days
from tillbook.reports.statements import (
    account_roll_forward,
    period_variance,
    trial_balance,
)
from tillbook.schemas import ITEM_MAP, JOURNAL, MAP_EDITS, SITE_MAP
from tillbook.sources.dataset import Dataset


@pytest.fixture
def data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


def parse_month_day(month_and_day: str) -> date:
    return date.fromisoformat(f"2017-{month_and_day}")


def journal(spark, *lines):
    """Create 2017 journal sales rows from (site, MM-DD, site code, account, amount) tuples."""
    return create_df(
        spark,
        JOURNAL,
        [
            (
                site,
                f"2017-{day[:2]}",
                parse_month_day(day),
                0,
                "f",
                line_no,
                code,
                account,
                "A",
                None,
                amount,
            )
            for line_no, (site, day, code, account, amount) in enumerate(lines, 1)
        ],
    )


def sales(spark, *lines):
    """Create a sales DataFrame with one source file per (site, date, amount) tuple."""
    return create_sales_df(
        spark,
        *[
            make_sales_lines(str(i), site, str(day), ("A", amount))
            for i, (site, day, amount) in enumerate(lines)
        ],
    )


def totals(df, group_cols: list[str], value_col: str) -> Counter:
    sums = Counter()
    for *group, value in rows(df, *group_cols, value_col):
        sums[tuple(group)] += value or 0
    return sums


def test_trial_balance_aggregates_by_site_code_and_keeps_null_codes_separate(spark):
    journal_df = journal(
        spark,
        ("North", "03-05", "1", "4000", 10),
        ("Annex", "03-06", "1", "4000", -4),
        ("South", "03-05", None, "4000", "0.005"),
        ("South", "03-05", None, None, -1),
    )
    assert rows(trial_balance(journal_df).drop("period")) == [
        ("account", None, None, 1, 0, -1, 1),
        ("account", "4000", None, 4, Decimal("10.005"), Decimal("6.005"), 3),
        ("period", None, None, 5, Decimal("10.005"), Decimal("5.005"), 4),
        ("site_account", None, None, 1, 0, -1, 1),
        ("site_account", "4000", None, 0, Decimal("0.005"), Decimal("0.005"), 1),
        ("site_account", "4000", "1", 4, 10, 6, 2),
    ]


@pytest.mark.parametrize("column", ["debit", "credit", "row_count"])
def test_trial_balance_levels_roll_up_to_parent_totals(data, column):
    def sum_level(level: str, *group_cols: str) -> Counter:
        return totals(
            trial_balance(data.journal).filter(F.col("level") == level),
            [*group_cols],
            column,
        )

    assert sum_level("site_account", "period", "gl_account") == sum_level(
        "account", "period", "gl_account"
    )
    assert sum_level("account", "period") == sum_level("period", "period")


def test_roll_forward_carries_balance_across_gaps_and_month_ends(spark):
    journal_df = journal(
        spark,
        ("North", "03-30", "1", "2164", 10),
        ("North", "03-30", "1", "2164", -3),
        ("North", "03-31", "1", None, 99),
        ("North", "04-09", "1", "2164", -8),
        ("South", "04-09", "1", "2164", 1),
    )
    assert rows(account_roll_forward(journal_df).drop("gl_account")) == [
        ("North", parse_month_day("03-30"), 0, 3, 10, 7),
        ("North", parse_month_day("04-09"), 7, 8, 0, -1),
        ("South", parse_month_day("04-09"), 0, 0, 1, 1),
    ]


def test_opening_balance_equals_previous_closing_balance(data):
    for _, days in itertools.groupby(
        rows(account_roll_forward(data.journal)), lambda row: row[:2]
    ):
        balance = 0
        for *_, opening, debit, credit, closing in days:
            assert (opening, closing) == (balance, balance + credit - debit)
            balance = closing


def test_variance_includes_accounts_added_or_removed_between_adjacent_months(spark):
    journal_df = journal(
        spark,
        ("North", "01-05", "1", "kept", -10),
        ("North", "01-05", "1", "gone", 4),
        ("North", "02-05", "1", "kept", -15),
        ("North", "02-05", "1", "new", 2),
        ("North", "03-05", "1", None, 1),
        ("North", "04-05", "1", "kept", 1),
    )
    assert rows(period_variance(journal_df).drop("site")) == [
        ("2017-02", "gone", 0, 4, -4, -1.0),
        ("2017-02", "kept", -15, -10, -5, -0.5),
        ("2017-02", "new", 2, 0, 2, None),
    ]


def test_month_close_requires_all_days_present_coded_and_balanced(spark):
    def make_february_lines(site: str, days=range(1, 29)):
        return [(site, f"02-{day:02}", "1", "4000", "0.005") for day in days]

    offsetting = [("off", "02-01", "1", "4000", 5), ("off", "02-02", "1", "4000", -5)]
    uncoded = [("blank", "02-01", None, "4000", 0), ("blank", "02-01", "1", None, 0)]
    base_lines = [
        *make_february_lines("ready"),
        *make_february_lines("off"),
        *make_february_lines("blank"),
        *make_february_lines("short", [1, 2]),
    ]
    assert rows(
        month_close_status(journal(spark, *base_lines, *offsetting, *uncoded))
    ) == [
        ("blank", "2017-02", 28, 0, 0, 2, False),
        ("off", "2017-02", 28, 0, 2, 0, False),
        ("ready", "2017-02", 28, 0, 0, 0, True),
        ("short", "2017-02", 2, 26, 0, 0, False),
    ]


def test_tie_out_reports_amounts_omitted_from_summary(spark):
    journal_df = journal(
        spark,
        ("North", "03-05", "1", "4000", 100),
        ("North", "03-05", None, "1099", -70),
        ("North", "03-05", None, "4000", 8),
        ("North", "03-05", "1", None, -3),
    )
    null_item_df = journal(spark, ("North", "03-05", "1", "1099", -1)).replace(
        "A", None
    )
    assert rows(summary_tie_out(journal_df.union(null_item_df))) == [
        ("North", "2017-03", 74, 108, 100, -70, 4, 3)
    ]


def test_upload_net_equals_summary_plus_omitted_amounts(data):
    for _, _, debit, credit, *components, _ in rows(summary_tie_out(data.journal)):
        assert credit - debit == sum(components)


def test_monetary_unit_sample_selects_lines_covering_selection_points(spark):
    amounts = [("A", 2), ("A", -1), ("A", 0), ("B", 9), ("B", -21), ("C", 9)]
    journal_df = journal(
        spark, *[(site, "03-05", "1", "4000", amount) for site, amount in amounts]
    )
    # Running totals are 2, 3, 3, 12, 33, 42; selection points are 3, 13, 23, 33.
    sample_df = monetary_unit_sample(journal_df, start=Decimal(3), interval=Decimal(10))
    assert rows(sample_df, "line_no", "running_total", "hits") == [
        (2, 3, 1),
        (5, 33, 3),
    ]


def test_monetary_unit_sample_includes_all_large_amounts_and_excludes_zeros(data):
    sample_df = monetary_unit_sample(
        data.journal, start=Decimal(2), interval=Decimal(5)
    )
    columns = ["site", "business_date", "source_file", "line_no", "amount"]
    high_value_rows = rows(
        data.journal.filter("leg = 0 AND abs(amount) >= 5"), *columns
    )
    assert high_value_rows and set(high_value_rows) <= set(rows(sample_df, *columns))
    assert rows(sample_df.filter("amount = 0")) == []


def test_correction_deltas_include_only_changes_to_resent_days(spark):
    item_map = create_df(spark, ITEM_MAP, [(1, "Voucher", "2164"), (2, "Cash", "1099")])
    maps = item_map, create_df(spark, SITE_MAP, [(1, "North", "1")])

    def make_day_lines(file_name: str, month_day: str, amount: int):
        return make_sales_lines(
            file_name, "North", f"2017-{month_day}", ("Voucher", amount), ("Cash", -10)
        )

    initial_df = create_sales_df(
        spark,
        make_day_lines("a", "03-05", 10),
        make_day_lines("b", "03-06", 10),
        make_day_lines("c", "03-07", 10),
    )
    journal_df = build_journal(select_valid_lines(initial_df), *maps)
    unchanged = make_day_lines("d", "03-05", 10)
    changed = make_day_lines("e", "03-06", 12)
    new = make_day_lines("f", "03-08", 1)
    conflicting = make_day_lines("g", "03-07", 1) + make_day_lines("h", "03-07", 2)
    deltas_df = correction_deltas(
        create_sales_df(spark, unchanged, changed, new, conflicting), *maps, journal_df
    )
    assert rows(deltas_df.drop("site", "site_id")) == [
        (parse_month_day("03-06"), "2164", 20, 24, 4),
        (parse_month_day("03-06"), "2165", -10, -12, -2),
    ]


def test_control_totals_assign_each_line_to_first_matching_category(spark):
    sales_df = create_sales_df(
        spark,
        make_sales_lines("a", "North", "2017-03-05", ("A", 7), ("B", -5), ("C", 0)),
        make_sales_lines("a", None, None, ("D", None), ("E", 2), first_line=4),
        make_sales_lines("a", "North", "2017-03-06", ("F", 30), first_line=6),
        make_sales_lines("b", "North", "2017-03-06", ("G", 1)),
        make_sales_lines("b", "South", "2017-03-07", ("H", -4), first_line=2),
    )
    assert rows(file_control_totals(sales_df)) == [
        ("a", 6, 2, 1, 1, 2, 5, 7, 32),
        ("b", 2, 0, 0, 2, 0, 0, 0, -3),
    ]


def test_control_totals_reconcile_line_counts_and_amounts(data):
    source_totals = totals(data.sales, ["source_file"], "amount")
    for file_name, lines_read, *category_counts, debit, credit, unposted in rows(
        file_control_totals(data.sales)
    ):
        assert (sum(category_counts), credit - debit + unposted) == (
            lines_read,
            source_totals[file_name,],
        )


def test_finds_missing_days_between_first_site_day_and_cutoff(spark):
    journal_df = journal(spark, ("North", "02-26", "1", "4000", 0))
    deliveries = [
        ("North", parse_month_day("03-02"), 1),
        ("North", parse_month_day("03-04"), 0),
        ("North", parse_month_day("03-20"), 1),
    ]
    deliveries += [
        ("South", parse_month_day("03-04"), 1),
        ("South", parse_month_day("03-05"), 1),
        ("New", parse_month_day("03-09"), 1),
    ]
    assert rows(
        find_missing_site_days(
            sales(spark, *deliveries), journal_df, as_of=parse_month_day("03-05")
        )
    ) == [
        ("North", parse_month_day("02-27"), parse_month_day("03-01"), 3, False),
        ("North", parse_month_day("03-03"), parse_month_day("03-05"), 3, True),
    ]


def test_unbalanced_streak_ends_at_balanced_or_missing_day_but_spans_months(spark):
    net_by_day = {
        "03-31": 5,
        "04-01": -5,
        "04-02": "0.005",
        "04-03": "0.015",
        "04-05": 1,
    }
    sales_df = sales(
        spark,
        *[("North", parse_month_day(day), net) for day, net in net_by_day.items()],
    )
    assert rows(find_unbalanced_streaks(reconcile_days(sales_df)).drop("site")) == [
        (parse_month_day("03-31"), parse_month_day("04-01"), 2, 0, 0),
        (
            parse_month_day("04-03"),
            parse_month_day("04-03"),
            1,
            Decimal("0.02"),
            Decimal("0.02"),
        ),
        (parse_month_day("04-05"), parse_month_day("04-05"), 1, 1, Decimal("1.02")),
    ]


def test_outliers_are_detected_per_site_and_weekday(spark):
    def make_weekly_sales(site: str, start_day: str, *amounts: int):
        return [
            (site, parse_month_day(start_day) + timedelta(weeks=i), amount)
            for i, amount in enumerate(amounts)
        ]

    # The lower median is 100; the absolute deviations 0, 1, 2, 2, 12, 13 have a lower median of 2.
    north_sales = make_weekly_sales(
        "North", "03-06", 98, 100, 101, 102, 112, 87
    ) + make_weekly_sales("North", "03-07", 1, 900)
    expected = [("North", parse_month_day("04-10"), 87, 100, 2, -6.5)]
    assert rows(find_outlier_days(sales(spark, *north_sales))) == expected
    zero_mad_sales = make_weekly_sales("South", "03-06", 5, 5, 5, 5, 5000)
    assert (
        rows(find_outlier_days(sales(spark, *north_sales, *zero_mad_sales))) == expected
    )


def test_lines_are_coded_with_latest_edit_as_of_received_time(spark):
    edits = [
        (9, "2017-03-02", "set", "A", "4001"),
        (8, "2017-03-02", "set", "A", "4999"),
    ]
    edits += [(1, "2017-03-03", "comment", "A"), (2, "2017-03-04", "delete", "A")]
    edits += [(3, "2017-03-05", "set", "A", "-", "x")] * 2
    lines = [
        make_sales_lines(n, None, None, ("A", 1), received_at=f"2017-03-0{n}")
        for n in "12345"
    ]
    item_map = create_df(spark, ITEM_MAP, [(1, "A", "4000", "x")])
    coded_df = code_lines_as_of(
        create_sales_df(spark, *lines), item_map, create_df(spark, MAP_EDITS, edits)
    )
    assert rows(coded_df, "source_file", "gl_account", "pwc", "edit_id") == [
        ("1", "4000", "x", None),
        ("2", "4001", None, 9),
        ("3", "4001", None, 9),
        ("4", None, None, 2),
        ("5", None, "x", 3),
    ]


def test_map_edits_do_not_apply_retroactively(data):
    cutoff = "TIMESTAMP_NTZ '2017-10-31'"
    early_sales_df = data.sales.filter(f"received_at < {cutoff}")
    edit_logs = data.map_edits, data.map_edits.filter(f"edited_at < {cutoff}")
    assert_same_rows(
        *[code_lines_as_of(early_sales_df, data.item_map, edits) for edits in edit_logs]
    )
