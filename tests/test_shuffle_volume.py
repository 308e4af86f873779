"""Tests for the shuffle volume of ledger jobs when site-day keys exceed the broadcast threshold."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.frames import assert_same_rows, create_df, rows, settings
from tests.support.scale import (
    LOW_BROADCAST_THRESHOLD_CONF,
    noting_shuffles,
    get_shuffle_row_counts,
    create_multi_site_journal,
)
from tillbook.distributed import running
from tillbook.distributed.scratch import materialize
from tillbook.operators.amendments import compute_amendments
from tillbook.operators.posting import Posting
from tillbook.operators.upload import order_journal
from tillbook.operators.versions import journal_as_of
from tillbook.plans import handover, rollback
from tillbook.schemas import ITEM_MAP, SITE_MAP


@pytest.fixture(scope="module")
def journal(spark):
    return create_multi_site_journal(spark)


@pytest.fixture(scope="module")
def maps(spark):
    return create_df(spark, ITEM_MAP, [(1, "Wash", "1099")]), create_df(
        spark, SITE_MAP, [(1, "A", "1")]
    )


def journal_to_sales(journal):
    timestamp = F.col("business_date").cast("timestamp_ntz")
    timestamp_cols = timestamp.alias("end_date"), timestamp.alias("received_at")
    return journal.select(
        "source_file", "line_no", "site", "item_name", "amount", *timestamp_cols
    )


def test_handover_shuffles_each_line_once_then_only_changed_days(
    spark, ledger, journal
):
    ledger.seed(journal=journal)
    with noting_shuffles(spark, "gl_account") as shuffle_counts:
        handover._store(ledger, "close", ["2017-03"])
    assert sum(shuffle_counts) == 4000
    assert rows(ledger.handed_over.read(), "line_no", "amount") == [(1, 2)] * 2000

    with noting_shuffles(spark, "gl_account") as shuffle_counts:
        amendments_df = materialize(
            compute_amendments(
                journal.filter("line_no != 7"), ledger.handed_over.read()
            )
        )
    assert sum(shuffle_counts) < 40 and rows(amendments_df, "line_no", "amount") == [
        (1, -1)
    ]


def test_amendment_numbering_is_independent_of_large_group_threshold(
    journal, monkeypatch
):
    skewed_site = F.when(F.col("line_no") < 90, "large").otherwise(F.col("site"))
    skewed_df = journal.withColumns(
        {"site": skewed_site, "item_name": F.col("line_no").cast("string")}
    )
    expected = rows(compute_amendments(skewed_df, skewed_df.limit(0)))
    monkeypatch.setattr(running, "LARGE_GROUP_ROWS", 50)
    assert_same_rows(compute_amendments(skewed_df, skewed_df.limit(0)), expected)


def test_replacing_many_days_filters_stored_rows_without_shuffle(
    spark, ledger, journal
):
    ledger.seed(journal=journal)
    recoded_df = journal.filter("line_no % 2000 > 0").withColumn(
        "gl_account", F.lit("4100")
    )
    with noting_shuffles(spark, "item_name") as shuffle_counts:
        ledger.journal.replace(recoded_df, keys=recoded_df)
    assert sum(shuffle_counts) == 0
    assert_same_rows(
        ledger.read_journal(), recoded_df.union(journal.filter("line_no % 2000 = 0"))
    )


def test_rollback_restores_many_days_without_shuffling_rows(spark, ledger, journal):
    ledger.seed(
        journal=journal.withColumns({"batch_id": F.lit("wrong"), "amount": F.lit(9)})
    )
    ledger.keep_history(journal)
    with noting_shuffles(spark, "item_name") as shuffle_counts:
        restored_df = materialize(rollback._get_previous_versions(ledger, journal))
    assert sum(shuffle_counts) == 0
    assert_same_rows(restored_df.select(*journal.columns), journal)


def test_order_journal_shuffles_once_and_matches_large_group_path(
    spark, journal, monkeypatch
):
    skewed_df = journal.withColumn("site", F.expr("if(line_no < 90, 'large', site)"))
    with noting_shuffles(spark, "source_file") as shuffle_counts:
        numbered_df = materialize(order_journal(skewed_df))
    assert shuffle_counts == [4000]
    monkeypatch.setattr(running, "LARGE_GROUP_ROWS", 50)
    assert_same_rows(order_journal(skewed_df), numbered_df)


def test_journal_as_of_rebuilds_snapshot_without_shuffling_rows(spark, ledger, journal):
    ledger.seed(journal=journal.withColumn("batch_id", F.lit("nightly-2017-04-02")))
    ledger.keep_history(journal.withColumn("amount", F.lit(9)))
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        snapshot_df = journal_as_of(
            ledger.journal.read(), ledger.history.read(), date(2017, 4, 1)
        )
        assert get_shuffle_row_counts(snapshot_df, "item_name") == []
        assert rows(snapshot_df, "amount") == [(9,)] * 4000


def test_reading_many_stored_days_does_not_shuffle_rows(spark, ledger, journal):
    expected_df = journal.filter("line_no % 2000 > 0")
    ledger.seed(journal=journal)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        matched_df = ledger.journal.read_matching(
            expected_df.select("site", "business_date")
        )
        assert get_shuffle_row_counts(matched_df, "item_name") == []
        assert_same_rows(matched_df.select(*journal.columns), expected_df)


def test_posting_shuffles_only_lines_of_resent_days(spark, maps):
    initial_df = journal_to_sales(
        create_multi_site_journal(spark, sites=10_000)
    ).withColumn("batch_id", F.lit("1"))
    resent_df = initial_df.filter("line_no % 10 = 0").withColumn("batch_id", F.lit("2"))
    posting = Posting.of(initial_df.union(resent_df), *maps)
    with noting_shuffles(spark, "amount") as shuffle_counts:
        posted_df, superseded_df = map(
            materialize, (posting.journal(), posting.superseded_journal())
        )
    assert (posted_df.count(), superseded_df.count()) == (20_000, 2000)
    assert 0 < sum(shuffle_counts) < 5000


def test_split_buckets_finds_emptied_partitions_without_joining_rows(
    spark, ledger, journal
):
    ledger.seed(journal=journal)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with noting_shuffles(spark, "bucket") as shuffle_counts, settings(
        spark, no_broadcast_conf
    ):
        ledger.journal.split_buckets(4)
    assert sum(shuffle_counts) < 50
    assert_same_rows(ledger.read_journal(), journal)
