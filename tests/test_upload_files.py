from itertools import groupby

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support.frames import (
    assert_same_rows,
    create_df,
    read_folder,
    rows,
    run_sql,
    settings,
)
from tillbook import filesystem
from tillbook.operators.upload import upload_rows
from tillbook.queries.posting_sql import EXPORT_UPLOAD_CSV
from tillbook.schemas import FILE_ARCHIVE
from tillbook.sinks.files import unpack_archive, write_parts
from tillbook.sinks.upload_files import (
    LARGE_MONTH_ROWS,
    read_upload_rows,
    write_upload_files,
)
from tillbook.sources.dataset import Dataset
from tillbook.sources.folder import PARTIAL_FILE_SUFFIX


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("large_month_rows", [LARGE_MONTH_ROWS, 4])
def test_writes_one_file_per_site_month_with_expected_records(
    spark, awkward_dir, tmp_path, large_month_rows
):
    journal_df = Dataset(spark, awkward_dir).journal
    write_upload_files(journal_df, str(tmp_path), large_month_rows=large_month_rows)

    _, records = run_sql(awkward_dir, EXPORT_UPLOAD_CSV)
    site_months = groupby(sorted(records), key=lambda record: record[:2])
    expected = [
        "".join(f"{record[3]}\n" for record in group).encode()
        for _, group in site_months
    ]
    written_files = read_folder(tmp_path)
    assert sorted(written_files.values()) == sorted(expected)
    assert len({name.lower() for name in written_files}) == len(written_files)


@pytest.mark.usefixtures("as_if_large")
def test_large_file_is_sorted_and_written_by_multiple_tasks(spark, tmp_path):
    chunks_df = (
        spark.range(900).orderBy(F.hash("id")).withColumn("file_path", F.lit("one.csv"))
    )
    chunks_df = chunks_df.withColumn("content", F.format_string("%03d\n", "id"))
    parts = rows(write_parts(chunks_df, f"file:{tmp_path}", ["id"]), "position", "part")
    contents = [(tmp_path / name).read_text() for _, name in parts]
    assert len(parts) == 3 and max(map(len, contents)) < 0.5 * sum(map(len, contents))
    assert "".join(contents) == "".join(f"{i:03}\n" for i in range(900))


def test_second_export_overwrites_files_and_round_trips(spark, awkward_dir, tmp_path):
    journal_df = Dataset(spark, awkward_dir).journal
    write_upload_files(journal_df.union(journal_df), str(tmp_path))
    write_upload_files(journal_df, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        actual_df = read_upload_rows(str(tmp_path), journal_df)
    assert_same_rows(
        actual_df, upload_rows(journal_df).replace("", None, "description")
    )


def test_task_failure_during_write_does_not_corrupt_output(
    spark, awkward_dir, tmp_path, monkeypatch
):
    class FlakyFileSystem(LocalFileSystem):
        def move(self, source, target):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made up for the test")
            super().move(source, target)

    journal_df = Dataset(spark, awkward_dir).journal
    with monkeypatch.context() as patch:
        patch.setattr(
            filesystem, "arrow_path", lambda uri: (FlakyFileSystem(), str(tmp_path))
        )
        write_upload_files(journal_df, str(tmp_path))

    assert any(name.endswith(PARTIAL_FILE_SUFFIX) for name in read_folder(tmp_path))
    expected_df = upload_rows(journal_df).replace("", None, "description")
    assert_same_rows(read_upload_rows(str(tmp_path), journal_df), expected_df)


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    archive_df = create_df(spark, FILE_ARCHIVE, [("../outside", "2017-01-01", b"x")])
    with pytest.raises(PythonException, match="not a plain path"):
        unpack_archive(archive_df, str(tmp_path / "inside"))
    assert read_folder(tmp_path) == {}
