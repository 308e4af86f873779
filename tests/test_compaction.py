"""Tests for bucket splitting and file compaction, which must leave all rows unchanged."""

import shutil
from pathlib import Path

import pytest

from tests.support.frames import create_df, read_folder, rows
from tillbook.cli import main
from tillbook.operators.mapping import ITEMS
from tillbook.plans import map_upkeep
from tillbook.plans.compaction import compact_ledger
from tillbook.schemas import ITEM_MAP, JOURNAL
from tillbook.sinks.ledger import Ledger

SITES = [f"site {i}" for i in range(24)]


@pytest.fixture
def grown(spark, tmp_path) -> Ledger:
    """Return a ledger with many sites in one bucket. The May partition has only one site."""
    site_periods = [
        (site, period) for site in SITES for period in ("2017-03", "2017-04")
    ]
    journal = [
        (
            site,
            period,
            f"{period}-05",
            0,
            site,
            n,
            None,
            None,
            f"{site}/{n**9}",
            None,
            1,
        )
        for site, period in [*site_periods, (SITES[0], "2017-05")]
        for n in range(60)
    ]
    return Ledger(spark, str(tmp_path / "ledger")).seed(
        journal=create_df(spark, JOURNAL, journal)
    )


def get_month_size_bytes(ledger: Ledger) -> int:
    key_df = create_df(ledger.spark, JOURNAL, [(SITES[0], "2017-03")]).select(
        "site", "period"
    )
    month_df = ledger.journal.read_near(key_df)
    return sum(
        Path(uri.removeprefix("file://")).stat().st_size
        for uri in month_df.inputFiles()
    )


def test_compaction_splits_full_buckets_merges_small_files_and_is_idempotent(
    spark, grown
):
    for row_no in range(3):
        grown.item_map.append(
            create_df(spark, ITEM_MAP, [(row_no, "Wash", str(row_no))])
        )
    rows_before = {name: rows(table.read()) for name, table in grown.tables.items()}
    bytes_before = get_month_size_bytes(grown)

    report_df = compact_ledger(Ledger(spark, grown.root), sites_per_bucket=7)
    assert rows(report_df.drop("bytes_before", "bytes_after")) == [
        ("item_map", 1, 1, 3, 1, 3, 3),
        ("journal", 1, 4, 3, len(grown.journal.read().inputFiles()), 2940, 2940),
    ]
    assert {
        name: rows(table.read()) for name, table in grown.tables.items()
    } == rows_before
    assert get_month_size_bytes(grown) < 0.6 * bytes_before

    files_before = read_folder(grown.root)
    main(["compact", "--ledger", grown.root, "--sites-per-bucket", "7"])
    assert read_folder(grown.root) == files_before


@pytest.mark.parametrize("loses_a_partition", [False, True])
def test_next_writer_completes_interrupted_bucket_split(
    spark, grown, monkeypatch, loses_a_partition
):
    rows_before = rows(grown.read_journal())
    original_write = grown.journal._write
    writes = []

    def fail_after_first_write(*args):
        if not writes:
            return writes.append(original_write(*args))
        if loses_a_partition:
            shutil.rmtree(f"{grown.journal.path}/period=2017-04")
        raise OSError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(grown.journal, "_write", fail_after_first_write)
        grown.journal.split_buckets(6)

    reopened = Ledger(spark, grown.root)
    march = read_folder(f"{grown.journal.path}/period=2017-03")
    if not loses_a_partition:
        subset_df = create_df(
            spark, JOURNAL, [row for row in rows_before if row[0] in SITES[:2]]
        )
        assert rows(reopened.read_months(subset_df)) == rows(subset_df)
        assert {
            reopened.read_month(SITES[1], p).count() for p in ("2017-03", "2017-04")
        } == {60}

    correction = (
        SITES[0],
        "2017-05",
        "2017-05-05",
        0,
        "fix",
        1,
        None,
        None,
        "Wash",
        None,
        9,
    )
    reopened.journal.replace(create_df(spark, JOURNAL, [correction]))
    unchanged = [row for row in rows_before if row[1] != "2017-05"]
    assert rows(reopened.read_journal()) == rows(
        create_df(spark, JOURNAL, [*unchanged, correction])
    )
    assert grown.journal.buckets() == 6
    assert read_folder(f"{grown.journal.path}/period=2017-03") == march


def test_table_without_periods_splits_only_into_multiples_of_bucket_count(
    spark, ledger
):
    items_df = create_df(spark, ITEM_MAP, enumerate(SITES))
    assert ledger.seed(items_df).item_map.split_buckets(2)
    assert rows(ledger.item_map.read_matching(items_df.select("item_name"))) == rows(
        items_df
    )
    with pytest.raises(ValueError, match="2 buckets cannot be split into 3"):
        ledger.item_map.split_buckets(3)


def test_repeated_map_updates_cap_file_count_and_preserve_row_numbers(
    spark, ledger, monkeypatch
):
    monkeypatch.setattr(map_upkeep, "MAX_MAP_FILES", 2)
    for name in "fedcba":
        map_upkeep.register_names(
            ledger.item_map, ITEMS, create_df(spark, ITEM_MAP, [(0, name)])
        )
        assert len(ledger.item_map.read().inputFiles()) <= 2
    assert rows(ledger.item_map.read(), "row_no", "item_name") == list(
        enumerate("fedcba", 1)
    )
