"""Helpers for building small test DataFrames and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from tillbook import filesystem, schemas

# Exercise large-data code paths on tiny inputs: no broadcasts, multiple partitions, small batches.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}

_STRING_PARSERS = {
    DecimalType: Decimal,
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
}


def create_arrow_table(schema, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Missing values become null. Decimals, dates and timestamps may be passed as strings.
    """

    def convert(value, field):
        parse = _STRING_PARSERS.get(type(field.dataType))
        return parse(value) if parse and isinstance(value, str | int) else value

    dict_rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    typed_rows = [
        {field.name: convert(row.get(field.name), field) for field in schema}
        for row in dict_rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def create_df(spark, schema, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def make_sales_lines(
    source_file, site, end_date, *sales, received_at="2017-04-01", first_line=1
):
    """Build sales lines for one file, site and end date from (item name, amount) pairs."""
    return [
        (source_file, line_no, site, end_date, item_name, amount, received_at)
        for line_no, (item_name, amount) in enumerate(sales, first_line)
    ]


def create_sales_df(spark, *files) -> DataFrame:
    return create_df(
        spark, schemas.SALES_LINES, [line for lines in files for line in lines]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def evaluate(spark, column_fn, data_type, values) -> list:
    """Apply a column function to each value and collect the results."""
    input_df = create_df(
        spark, schemas.build_schema(value=data_type), [(value,) for value in values]
    )
    return [row[0] for row in input_df.select(column_fn(input_df.value)).collect()]


def to_multiset(records) -> Counter:
    """Count rows for unordered comparison, rounding floats to 11 significant digits."""

    def normalise(value):
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalise, row)) for row in records)


def assert_same_rows(df: DataFrame, expected) -> None:
    actual_rows = to_multiset(
        zip(*[column.to_pylist() for column in df.toArrow().columns])
    )
    expected_rows = to_multiset(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def run_sql(data_dir, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        result = conn.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df, expected)


def write_folder(folder: Path, files: dict[str, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_folder(folder) -> dict[str, bytes]:
    files = [path for path in Path(folder).rglob("*") if path.is_file()]
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def record_listings(monkeypatch, log_path: Path):
    """Log subsequent directory listings made by tasks and return a function that reads the log."""

    class RecordingFileSystem(LocalFileSystem):
        def get_file_info(self, selector):
            with log_path.open("a") as log_file:
                log_file.write(f"{selector.base_dir} recursive={selector.recursive}\n")
            return super().get_file_info(selector)

    monkeypatch.setattr(
        filesystem,
        "arrow_path",
        lambda uri: (RecordingFileSystem(), uri.removeprefix("file:")),
    )
    return lambda: log_path.read_text().splitlines()


def record_partition_scans(monkeypatch, table) -> list[tuple[str, ...]]:
    """Record the partition of each non-backup file listed by subsequent reads of the table."""
    partitions, read_folders = [], table._read_folders

    def read_and_record(*args, **kwargs):
        df = read_folders(*args, **kwargs)
        paths = (uri.split(f"{table.path}/")[1] for uri in df.inputFiles())
        partitions.extend(
            tuple(path.split("/")[:-1]) for path in paths if "_backup" not in path
        )
        return df

    monkeypatch.setattr(table, "_read_folders", read_and_record)
    return partitions


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
