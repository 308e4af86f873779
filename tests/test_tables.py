import dataclasses
import shutil

import pytest
from pyspark.sql import functions as F

from tests.support.frames import assert_same_rows, get_executed_plan, create_df, rows
from tillbook.schemas import FINDINGS, JOURNAL
from tillbook.sinks.ledger import JOURNAL_LAYOUT, Ledger
from tillbook.sinks.table import KeyedTable
from tillbook.sources.dataset import Dataset


def days(spark, *lines):
    """Create a journal DataFrame from (site, date, amount) tuples."""
    return create_df(
        spark,
        JOURNAL,
        [
            {
                "site": site,
                "period": day[:7],
                "business_date": day,
                "leg": 0,
                "amount": amount,
            }
            for site, day, amount in lines
        ],
    )


def test_unwritten_table_reads_as_empty(ledger):
    assert ledger.read_journal().dtypes == [
        (f.name, f.dataType.simpleString()) for f in JOURNAL
    ]
    assert (
        rows(ledger.read_journal()) == rows(ledger.read_month("North", "2017-03")) == []
    )


def test_replace_removes_stale_rows_and_leaves_other_dates_untouched(spark, ledger):
    untouched_rows = [
        ("007", "2017-04-05", 4),
        ("007", "2017-03-06", 5),
        ("7", "2017-03-05", 3),
    ]
    stale_rows = [("007", "2017-03-05", 1), ("007", "2017-03-05", 2)]
    ledger.journal.replace(days(spark, *stale_rows, *untouched_rows))
    files_before = ledger.read_journal().inputFiles()

    ledger.journal.replace(days(spark, ("007", "2017-03-05", 9)))
    assert_same_rows(
        ledger.read_journal(), days(spark, ("007", "2017-03-05", 9), *untouched_rows)
    )
    changed_files = set(files_before) ^ set(ledger.read_journal().inputFiles())
    assert changed_files and all(
        "business_date=2017-03-05" in path for path in changed_files
    )


def test_replace_overwrites_day_regardless_of_stored_period(spark, ledger):
    other_period_df = days(spark, ("North", "2017-03-31", 1)).withColumn(
        "period", F.lit("2017-04")
    )
    ledger.seed(journal=other_period_df).journal.replace(
        days(spark, ("North", "2017-03-31", 2))
    )
    assert rows(ledger.read_journal(), "period", "amount") == [("2017-03", 2)]


def test_retry_after_failed_partition_overwrite_preserves_other_sites(
    spark, tmp_path, monkeypatch
):
    ledger = Ledger(spark, str(tmp_path), buckets=1)
    ledger.seed(
        journal=days(spark, ("North", "2017-03-05", 1), ("South", "2017-03-05", 2))
    )
    correction_df = days(spark, ("North", "2017-03-05", 9))

    def delete_partition_and_fail(*args):
        shutil.rmtree(tmp_path / "journal" / "period=2017-03")
        raise OSError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(ledger.journal, "_write", delete_partition_and_fail)
        ledger.journal.replace(correction_df)

    Ledger(spark, str(tmp_path)).journal.replace(correction_df)
    assert rows(ledger.read_journal(), "site", "amount") == [("North", 9), ("South", 2)]


def test_reopened_table_keeps_original_bucket_count(spark, tmp_path):
    sites = [f"site {i}" for i in range(12)]
    root = str(tmp_path / "odd [name] 100%")
    original = Ledger(spark, root, buckets=5)
    original.journal.append(days(spark, *[(site, "2017-03-05", 1) for site in sites]))
    reopened = Ledger(spark, root, buckets=2)
    reopened.journal.replace(days(spark, *[(site, "2017-03-05", 2) for site in sites]))
    assert rows(reopened.read_journal(), "site", "amount") == sorted(
        (site, 2) for site in sites
    )


def test_union_of_all_site_months_equals_full_journal(spark, awkward_dir, ledger):
    journal_df = Dataset(spark, awkward_dir).journal
    ledger.seed(journal=journal_df)
    site_months = rows(journal_df.select("site", "period").distinct())
    assert_same_rows(
        journal_df,
        [
            row
            for site_month in site_months
            for row in rows(ledger.read_month(*site_month))
        ],
    )


def test_read_month_lists_one_period_and_prunes_to_one_bucket(spark, ledger):
    ledger.seed(
        journal=days(spark, ("North", "2017-03-05", 1), ("North", "2017-04-05", 1))
    )
    month_df = ledger.read_month("North", "2017-03")
    assert all("period=2017-03" in path for path in month_df.inputFiles())
    assert (
        "isnotnull(bucket" in get_executed_plan(month_df).split("PartitionFilters")[1]
    )


def test_correction_lists_only_affected_date_and_bucket(spark, tmp_path, monkeypatch):
    ledger = Ledger(spark, str(tmp_path), buckets=4)
    dates = ["2017-02-05", "2017-03-05", "2017-03-06"]
    ledger.seed(
        journal=days(
            spark, *[(f"site {i}", day, 1) for i in range(20) for day in dates]
        )
    )
    correction_df = days(spark, ("site 1", "2017-03-05", 9))

    def get_partitions(paths) -> set[tuple]:
        return {
            tuple(path.split("/")[-3:-1]) for path in paths if "_backup" not in path
        }

    (target_partition,) = get_partitions(
        ledger.journal.read_near(correction_df.drop("period")).inputFiles()
    )
    assert target_partition[0] == "business_date=2017-03-05"
    month_files = [
        path
        for path in ledger.read_months(correction_df).inputFiles()
        if "/journal/" in path
    ]
    assert get_partitions(month_files) == {
        target_partition,
        ("business_date=2017-03-06", target_partition[1]),
    }

    listed_files = []
    read_folders = ledger.journal._read_folders

    def spy_read_folders(*args, **kwargs):
        df = read_folders(*args, **kwargs)
        listed_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(ledger.journal, "_read_folders", spy_read_folders)
    ledger.journal.replace(correction_df)
    assert get_partitions(listed_files) == {target_partition}


def test_new_table_derives_bucket_count_from_initial_sites(spark, tmp_path):
    layout = dataclasses.replace(JOURNAL_LAYOUT, names_per_bucket=10)
    table = KeyedTable(spark, str(tmp_path), layout)
    table.append(days(spark, *[(f"site {i}", "2017-03-05", 1) for i in range(35)]))
    assert len(list(tmp_path.rglob("bucket=*"))) == 4


def test_store_overwrites_existing_batch_even_with_empty_input(spark, ledger):
    def create_findings_df(*kinds):
        return create_df(spark, FINDINGS, [{"kind": kind} for kind in kinds])

    ledger.findings.store(create_findings_df("a", "b"), "007")
    ledger.findings.store(create_findings_df("c"), "late/2")
    ledger.findings.store(create_findings_df("d"), "007")
    assert rows(ledger.findings.read(), "batch_id", "kind") == [
        ("007", "d"),
        ("late/2", "c"),
    ]
    ledger.findings.store(create_findings_df(), "late/2")
    assert rows(ledger.findings.read(), "batch_id", "kind") == [("007", "d")]
