"""Tests for how file listing and reading are distributed across Spark tasks."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.support.frames import (
    create_df,
    record_listings,
    rows,
    settings,
    write_folder,
)
from tillbook.schemas import JOURNAL, LONG, TEXT, build_schema
from tillbook.sinks.upload_files import list_upload_files, write_upload_files
from tillbook.sources.folder import (
    Folder,
    list_files,
    repartition_by_size,
    read_text_lines,
)

PERIODS = [f"2017-{month:02}" for month in range(1, 13)]


def create_full_year_journal(spark):
    keys = [(site, period, f"{period}-05") for period in PERIODS for site in "ab"]
    return create_df(
        spark, JOURNAL, [(*key, 0, "f", 1, "1", "40", "A", None, 1) for key in keys]
    )


def test_upload_listing_uses_one_task_per_month(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "upload")
    write_upload_files(create_full_year_journal(spark), folder)
    get_listings = record_listings(monkeypatch, tmp_path / "listings")
    files = rows(
        list_upload_files(spark, folder).select("period", F.spark_partition_id())
    )
    assert (
        len(files) == 24 and len(set(files)) == len({task for _, task in files}) == 12
    )
    assert sorted(get_listings()) == [
        f"{folder} recursive=False",
        *(f"{folder}/{period} recursive=True" for period in PERIODS),
    ]


def test_recursive_listing_finds_files_at_every_depth(spark, tmp_path):
    files = {"top": b"1", "_a/b": b"", "_a/c/d:e": b"123", "f g/h": b"12"}
    listing_df = list_files(
        spark, Folder(write_folder(tmp_path, files), recursive=True)
    )
    assert dict(rows(listing_df, "file_path", "size_bytes")) == {
        p: len(files[p]) for p in files
    }


def test_repartition_by_size_isolates_large_files_and_bounds_other_partitions(spark):
    rng, max_bytes = random.Random(1), 4 << 20
    sizes = [int(rng.paretovariate(1) * 20_000) % max_bytes for _ in range(2000)] + [
        max_bytes,
        90 << 20,
    ]
    files = [(f"file {i}", size) for i, size in enumerate(sizes)]
    listing_df = create_df(spark, build_schema(file_path=TEXT, size_bytes=LONG), files)
    by_task = defaultdict(list)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(max_bytes)}):
        repartitioned_df = repartition_by_size(listing_df)
    for task, size in rows(
        repartitioned_df.select(F.spark_partition_id(), "size_bytes")
    ):
        by_task[task].append(size)
    assert [by_task.pop(0), by_task.pop(1)] == [[90 << 20], [max_bytes]]
    assert (
        sum(map(len, by_task.values())) == 2000
        and max(map(sum, by_task.values())) < 2 * max_bytes
    )


def test_large_files_with_special_names_are_split_across_tasks_and_read_once(
    spark, tmp_path
):
    lines = [b"x" * length for length in (4, 7, 0, 0, 5, 30, 1, 8, 2)]
    names = ["_first.csv", ".second.csv", "12:30 100%.csv"]
    content = "\N{BOM}".encode() + b"\n".join(lines)
    folder = Folder(write_folder(tmp_path, dict.fromkeys(names, content)))
    result = read_text_lines(list_files(spark, folder), folder, split_bytes=8)
    result = result.withColumn("task", F.spark_partition_id()).collect()
    for name in names:
        file_rows = sorted(
            (r for r in result if r.file_path == name), key=lambda r: r.split_start
        )
        assert [r.line for r in file_rows] == lines
        assert len({r.task for r in file_rows}) > 2
