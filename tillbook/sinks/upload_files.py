"""Read and write ledger upload files: one sorted CSV file with a header per site and month.

A regular site-month is sorted and written by a single task. A large one is sorted across the
cluster and written as part files, which are then concatenated.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.scratch import materialize
from tillbook.distributed.tally import MetricsObserver
from tillbook.functions.csv_text import (
    join_fields,
    quote_field,
    split_fields,
    unquote_field,
)
from tillbook.functions.labels import PERIOD_TITLE_PREFIX
from tillbook.functions.money import format_money
from tillbook.functions.names import sanitize_file_name_part, folder_name
from tillbook.operators.upload import JOURNAL_ORDER, format_upload_rows
from tillbook.rules import DEFAULT_RULES, UploadFormat
from tillbook.schemas import LINE_KEY, MONEY, SITE_MONTH, UPLOAD, UPLOAD_HEADERS
from tillbook.sinks.files import write_files, write_large_files
from tillbook.sources.csv_records import read_csv_records
from tillbook.sources.folder import Folder, list_files, list_subfolders

HEADER = ",".join(UPLOAD_HEADERS.values())
LARGE_MONTH_ROWS = 250_000

_SORT_COLUMNS = (*JOURNAL_ORDER, *LINE_KEY)
_FILE_PATH_PATTERN = (
    rf"\A([^/]+)/{PERIOD_TITLE_PREFIX} - ([^/]+) - \1 - \p{{XDigit}}{{16}}\.csv\z"
)


def upload_file_path() -> Column:
    """Like ``2017-03/Sales Entry - North - 2017-03 - 5c1f09a2b7d3e864.csv``.

    The digest keeps apart sites whose names differ only in case or in characters that a file name
    cannot hold.
    """
    site = sanitize_file_name_part(F.col("site"))
    period = sanitize_file_name_part(F.col("period"))
    digest = F.left(F.sha2(F.concat_ws("/", "period", "site"), 256), F.lit(16))
    name = F.concat_ws(" - ", F.lit(PERIOD_TITLE_PREFIX), site, period, digest)
    # Unlike ``concat``, this is non-nullable, so joining on it pushes no null filter to the scan.
    return F.format_string("%s/%s.csv", period, name)


def with_file_paths(months_df: DataFrame) -> DataFrame:
    """Return ``site, period, file_path`` for each distinct site and month in ``months_df``."""
    return (
        months_df.select(*SITE_MONTH)
        .distinct()
        .withColumn("file_path", upload_file_path())
    )


def write_upload_files(
    journal_df: DataFrame,
    folder: str,
    upload_format: UploadFormat = DEFAULT_RULES.upload,
    large_month_rows: int = LARGE_MONTH_ROWS,
) -> DataFrame:
    """Write or overwrite one file per site and month. ``journal_df`` must contain complete months.

    Returns the ``site`` and ``period`` of the files written.
    """

    def build_csv_chunks(
        df: DataFrame, files_df: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Union the CSV records and headers. Headers have null sort keys, so they sort first."""
        records_df = _to_csv_records(
            format_upload_rows(
                df, upload_format, keep=[*SITE_MONTH, *_SORT_COLUMNS, *extra_columns]
            )
        )
        return union_by_name(
            records_df, files_df.withColumn("content", F.lit(HEADER + "\n"))
        )

    is_large = F.col("count") > large_month_rows
    observer = MetricsObserver(
        journal_df.groupBy(*SITE_MONTH).count(), F.count_if(is_large).alias("large")
    )
    row_counts_df = materialize(observer.rows)
    large_months_df, regular_months_df = (
        row_counts_df.filter(condition).select(
            *SITE_MONTH, upload_file_path().alias("file_path")
        )
        for condition in (is_large, ~is_large)
    )
    if observer.observed()["large"]:
        large_journal_df = lookup_join(journal_df, large_months_df, SITE_MONTH, "inner")
        write_large_files(
            build_csv_chunks(large_journal_df, large_months_df, "file_path"),
            folder,
            SITE_MONTH,
            _SORT_COLUMNS,
        )
        journal_df = lookup_join(journal_df, large_months_df, SITE_MONTH, "anti")
    write_files(
        build_csv_chunks(journal_df, regular_months_df),
        folder,
        SITE_MONTH,
        _SORT_COLUMNS,
    )
    return row_counts_df.select(*SITE_MONTH)


def write_numbered_files(
    upload_df: DataFrame, files_df: DataFrame, folder: str
) -> None:
    """Write ``<file_path>.csv`` for each file in ``files_df``, with rows sorted by ``row_pos``."""
    path = F.concat("file_path", F.lit(".csv")).alias("file_path")
    records_df = _to_csv_records(upload_df.select(path, "row_pos", *UPLOAD.names))
    headers_df = files_df.select(path, F.lit(HEADER + "\n").alias("content"))
    write_large_files(
        union_by_name(records_df, headers_df), folder, ["file_path"], ["row_pos"]
    )


def upload_folder(path: str) -> Folder:
    return Folder(path, ".csv", recursive=True, may_be_absent=True)


def list_upload_files(
    spark: SparkSession, folder: str, periods: Collection[str] | None = None
) -> DataFrame:
    """List files matching the upload path pattern, parsing ``site`` and ``period`` from the path.

    Parsed values are exact only for short names that need no sanitizing. Use ``with_file_paths``
    to map exact values to paths. Each month is listed in a separate task. If ``periods`` is given,
    only those months are listed.
    """
    parsed_columns = {
        "site": F.regexp_extract("file_path", _FILE_PATH_PATTERN, 2),
        "period": F.regexp_extract("file_path", _FILE_PATH_PATTERN, 1),
    }
    if periods is None:
        files_df = list_files(spark, upload_folder(folder))
    else:
        files_df = list_subfolders(
            spark, upload_folder(folder), set(map(folder_name, periods))
        )
    return files_df.filter(F.col("file_path").rlike(_FILE_PATH_PATTERN)).withColumns(
        parsed_columns
    )


def read_upload_records(folder: str, months_df: DataFrame) -> DataFrame:
    """Read ``site, period, row_pos, csv_record`` from existing files for the given site-months.

    The header is row 0. No other files are opened and no other months are listed.
    """
    periods = [row.period for row in months_df.select("period").distinct().collect()]
    files_df = list_upload_files(months_df.sparkSession, folder, periods).drop(
        *SITE_MONTH
    )
    files_df = materialize(files_df.join(with_file_paths(months_df), "file_path"))
    return read_csv_records(files_df, upload_folder(folder), keep=SITE_MONTH).select(
        *SITE_MONTH,
        F.col("record_no").alias("row_pos"),
        F.col("record").alias("csv_record"),
    )


def read_upload_rows(folder: str, months_df: DataFrame) -> DataFrame:
    """Parse upload files into ``site, period, row_pos`` and the ten typed upload columns."""
    records_df = read_upload_records(folder, months_df).filter(F.col("row_pos") > 0)
    columns = [
        unquote_field(F.col("fields")[position]).cast(field.dataType).alias(field.name)
        for position, field in enumerate(UPLOAD)
    ]
    fields_df = records_df.withColumn("fields", split_fields(F.col("csv_record")))
    return fields_df.select(*SITE_MONTH, "row_pos", *columns).fillna(
        "", ["ref_1", "ref_2"]
    )


def _to_csv_records(df: DataFrame) -> DataFrame:
    """Replace the upload columns with ``content``, a newline-terminated CSV record."""
    fields = [
        (
            format_money(F.col(field.name))
            if field.dataType == MONEY
            else quote_field(F.col(field.name).cast("string"))
        )
        for field in UPLOAD
    ]
    record = F.concat(join_fields(*fields), F.lit("\n"))
    return df.withColumn("content", record).drop(*UPLOAD.names)
