"""The broken exports here are made up for the tests."""

import csv
import io
import random

import pytest

from tests.support import by_hand
from tests.support.frames import assert_same_rows, rows, settings, write_folder
from tests.support.workbooks import SALES_HEADER
from tillbook.queries import files as queries
from tillbook.sources.folder import Folder
from tillbook.sources.sales_csv import scan_sales_csv

HEADER = b"Site,End Date,(Item) Name,Amount\n"


@pytest.mark.parametrize("split_bytes", ["20", "128m"])
def test_malformed_file_yields_single_error_row(spark, tmp_path, split_bytes):
    valid_csv = HEADER + b"N,,A,1\n"
    files = {
        "empty": b"",
        "blank": b"\n\r\n",
        "mark only": "\N{BOM}".encode(),
        "header": valid_csv.replace(b"Amount", b"Total"),
        "latin": valid_csv + b"N,,caf\xe9,1\n",
        "_latin": valid_csv + b"N,,caf\xe9,1\n",
        "unclosed": valid_csv + b'N,,"A,1\nN,,B,2\n',
        "after quote": valid_csv + b'N,,"A"B,1\n',
        "stray quotes": valid_csv + b'N,,12" pad,1\nN,,14" pad,1\n',
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines_df = scan_sales_csv(
            spark, Folder(write_folder(tmp_path, files | {"no lines": HEADER}))
        )
    assert rows(lines_df, "source_file", "line_no", "problem") == [
        (name, 0, "bad_file") for name in sorted(files)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("split_bytes", ["3000", "128m"])
def test_parsed_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(3)
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(SALES_HEADER)
    for i in range(300):
        length = 6000 if i == 150 else rng.randint(0, 60)
        item_name = "".join(rng.choices(['"', ",", "\n", "\r\n", "é", "a"], k=length))
        writer.writerow(["x" * 9000 if i == 200 else "N", "", item_name, i])
    content = buffer.getvalue().encode()

    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines_df = scan_sales_csv(
            spark, Folder(write_folder(tmp_path, {"a.csv": content}))
        )
    assert_same_rows(lines_df, by_hand.parse_csv_lines("a.csv", content))


@pytest.fixture(scope="module")
def sample(data_root):
    data_dir = str(data_root / "sf0.01")
    expected_lines = [
        line
        for name, content in by_hand.read_archived_files(data_dir, "drop_files").items()
        if name.endswith("-2017.csv") and "/" not in name
        for line in by_hand.parse_csv_lines(name, content)
    ]
    return data_dir, expected_lines


def test_sample_exports_match_reference_parser(spark, sample):
    data_dir, expected_lines = sample
    assert_same_rows(queries.scan_sales_csv(spark, data_dir), expected_lines)
