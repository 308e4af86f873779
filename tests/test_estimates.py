"""Test approximate aggregates against exact results, and models against held-out data."""

import bisect
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.frames import (
    assert_same_rows,
    make_sales_lines,
    create_df,
    rows,
    run_sql,
    create_sales_df,
)
from tillbook.models.accounts import suggest_accounts
from tillbook.models.takings import forecast_takings
from tillbook.plans.modelling import forecast_and_score, suggest_and_score
from tillbook.queries import balancing
from tillbook.queries.common_sql import CREDIT, WITH_INPUTS
from tillbook.schemas import ITEM_MAP
from tillbook.sources.dataset import Dataset

CUTOFF = date(2017, 11, 26)


@pytest.fixture
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["large sample", "awkward"])
def either_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, either_dir):
    statement = f"""{WITH_INPUTS} SELECT gl_account, list(amount ORDER BY amount)
                    FROM sold LEFT JOIN items USING (item_name) GROUP BY gl_account"""
    amounts = dict(run_sql(either_dir, statement)[1])
    quantiles = rows(balancing.approx_amount_quantiles(spark, either_dir))
    assert len(quantiles) == 5 * len(amounts)
    for account, pct, count, amount in quantiles:
        lower = bisect.bisect_left(amounts[account], amount)
        upper = bisect.bisect_right(amounts[account], amount)
        assert count == len(amounts[account]) and lower < upper
        assert (
            lower <= (pct / 100 + 0.001) * count + 1
            and upper >= (pct / 100 - 0.001) * count - 1
        )


def test_approx_distinct_counts_are_within_tolerance_at_each_rollup_level(
    spark, either_dir
):
    statement = f"""{WITH_INPUTS} SELECT site, period, count(*), count(DISTINCT item_name)
                    FROM valid WHERE item_name IS NOT NULL GROUP BY ROLLUP (period, site)"""
    exact_counts = {row[:2]: row[2:] for row in run_sql(either_dir, statement)[1]}
    estimates = rows(balancing.approx_distinct_items(spark, either_dir))
    for level, site, period, line_count, approx_items in estimates:
        exact_lines, exact_items = exact_counts.pop((site, period))
        assert level == ["site_period", "period", "all"][[site, period].count(None)]
        assert line_count == exact_lines and approx_items == pytest.approx(
            exact_items, rel=0.03
        )
    assert not exact_counts


def test_account_suggestions_meet_accuracy_threshold_on_held_out_names(
    spark, sample_dir, ledger
):
    data = Dataset(spark, sample_dir)
    suggestions = rows(suggest_and_score(data.sales, data.item_map, ledger, "test"))
    statement = f"""{WITH_INPUTS} SELECT item_name, gl_account
                    FROM (SELECT item_name FROM sold UNION SELECT item_name FROM items)
                    LEFT JOIN items USING (item_name) WHERE item_name IS NOT NULL ORDER BY 1"""
    assert [row[:2] for row in suggestions] == run_sql(sample_dir, statement)[1]

    accounts = {label for _, label, _, _ in suggestions if label}
    assert all(
        pred in accounts and 0 <= confidence <= 1
        for _, _, pred, confidence in suggestions
    )
    matches = [label == pred for _, label, pred, _ in suggestions if label]
    scores = dict(rows(ledger.model_scores.read(), "metric", "value"))
    assert (
        scores["accuracy"] == pytest.approx(statistics.mean(matches))
        and scores["accuracy"] > 0.85
    )
    assert scores["confidence_when_right"] > scores["confidence_when_wrong"] + 0.1


def collect_suggestions(spark, labels: dict) -> dict:
    items_df = create_df(
        spark, ITEM_MAP, [(i, *label) for i, label in enumerate(labels.items())]
    )
    return {
        row[0]: row[2:]
        for row in rows(suggest_accounts(create_sales_df(spark), items_df))
    }


def test_own_label_does_not_leak_into_suggestion(spark):
    other_labels = {"Quick Wash": "4000", "Full Wash": "4000", "Hot Coffee": "4210"}
    label_sets = [
        other_labels | {"Van Wsh": own_label} for own_label in ("9", "4210", "-")
    ]
    suggestions = {
        collect_suggestions(spark, labels)["Van Wsh"] for labels in label_sets
    }
    assert [account for account, _ in suggestions] == ["4000"]


def test_suggestion_is_null_only_when_no_other_item_is_labelled(spark):
    assert collect_suggestions(spark, {"A": "1", "?": "-"}) == {
        "A": (None, None),
        "?": ("1", 0),
    }
    assert collect_suggestions(spark, {"A": "1", "B": "2"}) == {
        "A": ("2", 0),
        "B": ("1", 0),
    }
    assert collect_suggestions(spark, {"A": "-"}) == {"A": (None, None)}


def test_forecast_beats_per_site_median_baseline(spark, sample_dir, ledger):
    statement = (
        f"{WITH_INPUTS} SELECT site, business_date, {CREDIT} FROM valid GROUP BY ALL"
    )
    actuals = {row[:2]: row[2] for row in run_sql(sample_dir, statement)[1]}
    train: dict[str, list] = {}
    for (site, day), amount in actuals.items():
        if day <= CUTOFF:
            train.setdefault(site, []).append(amount)

    forecasts = rows(
        forecast_and_score(Dataset(spark, sample_dir).sales, CUTOFF, ledger)
    )
    keys = [
        (s, CUTOFF + timedelta(n))
        for s in train
        if len(train[s]) >= 14
        for n in range(1, 15)
    ]
    assert [row[:3] for row in forecasts] == [
        (*key, actuals.get(key)) for key in sorted(keys)
    ]

    holdout = [row for row in forecasts if row[2] is not None]
    error = statistics.median(
        abs(float(actual) - forecast) for _, _, actual, forecast in holdout
    )
    baseline = statistics.median(
        abs(row[2] - statistics.median(train[row[0]])) for row in holdout
    )
    assert error < 0.9 * float(baseline)
    scores = dict(rows(ledger.model_scores.read(), "metric", "value"))
    assert scores["median_error"] == pytest.approx(error, rel=0.05)


def test_forecast_ignores_data_after_cutoff(spark, sample_dir):
    sales_df = Dataset(spark, sample_dir).sales
    train_df = sales_df.filter(F.col("end_date").cast("date") <= CUTOFF)
    assert_same_rows(
        *[forecast_takings(df, CUTOFF).drop("actual") for df in (sales_df, train_df)]
    )


def test_forecast_handles_outliers_and_zero_revenue(spark):
    def make_history(site, amounts):
        days = [str(CUTOFF - timedelta(offset)) for offset in range(len(amounts))]
        return [
            make_sales_lines(site + day, site, day, ("A", a))[0]
            for day, a in zip(days, amounts)
        ]

    with_outlier = make_history("typo", [9_000_000_000] + [100] * 69)
    refunds = make_history("refunds", [-5] * 14)
    sales_df = create_sales_df(
        spark, with_outlier, refunds, make_history("new", [1] * 13)
    )
    assert rows(forecast_takings(sales_df, CUTOFF), "site", "forecast") == (
        [("refunds", pytest.approx(0, abs=0.5))] * 14
        + [("typo", pytest.approx(100, rel=0.2))] * 14
    )
