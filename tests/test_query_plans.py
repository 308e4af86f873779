"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from tests.support.frames import get_executed_plan
from tillbook.queries import closing, steps


@pytest.fixture
def plan_of(spark, data_root):
    return lambda query: get_executed_plan(query(spark, str(data_root / "sf0.001")))


def test_reconcile_days_prunes_columns_and_pushes_down_filter(plan_of):
    plan = plan_of(steps.reconcile_days)
    assert (
        "ReadSchema: struct<site:string,end_date:timestamp_ntz,amount:decimal(18,4)>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*Not\(EqualTo\(amount,0", plan)


def test_build_journal_shuffles_only_partial_aggregates(plan_of):
    shuffle_inputs = re.findall(
        r"- Exchange hashpartitioning.*\n(.*)", plan_of(steps.build_journal)
    )
    assert shuffle_inputs and all("partial_" in operator for operator in shuffle_inputs)


def test_top_items_applies_partial_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit.*10, Partial", plan_of(closing.top_items_by_account)
    )
