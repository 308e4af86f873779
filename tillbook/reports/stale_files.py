"""Reconcile upload files against the journal.

Both sides are first aggregated to a row count and a checksum per site-month, which keeps the
shuffle small. Only the months that differ are then compared record by record.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.scratch import materialize
from tillbook.functions.csv_text import parse_amount_field, split_fields, unquote_field
from tillbook.operators.upload import format_upload_rows
from tillbook.rules import DEFAULT_RULES, UploadFormat
from tillbook.schemas import MONEY, SITE_MONTH, UPLOAD, UPLOAD_HEADERS
from tillbook.sinks.upload_files import (
    list_upload_files,
    upload_file_path,
    upload_folder,
    with_file_paths,
)
from tillbook.sources.csv_records import read_csv_records

MISSING = "missing"
ORPHAN = "orphan"
UNREADABLE = "unreadable"
STALE = "stale"


def find_stale_upload_files(
    journal: DataFrame,
    folder: str,
    upload_format: UploadFormat = DEFAULT_RULES.upload,
    exported_months: DataFrame | None = None,
    periods: Collection[str] | None = None,
) -> DataFrame:
    """Return one row for each ``site``, ``period`` and ``file_path`` that fails reconciliation.

    ``problem`` is the first of these that applies:

    - ``missing``: the file does not exist.
    - ``orphan``: the journal has no rows for the file.
    - ``unreadable``: the file is not a CSV with the ten expected headers, and with ten fields and
      two valid amounts in every data record.
    - ``stale``: the records differ. Order, quoting, line endings and number format are ignored,
      but duplicate counts must match.

    ``journal_rows`` and ``file_rows`` are the row counts of each side. ``lacking_rows`` counts rows
    only in the journal, and ``surplus_rows`` rows only in the file. An unreadable file has no rows.

    File names encode the site lossily, so an orphan's exact site is looked up in
    ``exported_months``. Files that do not follow the upload naming pattern are ignored. If
    ``journal`` covers only some months, pass them as ``periods`` to skip listing the others' files.
    """
    files = materialize(list_upload_files(journal.sparkSession, folder, periods))
    mismatches = materialize(
        _compare_checksums(journal, files, folder, upload_format, exported_months)
    )

    is_stale = F.col("problem") == STALE
    stale = mismatches.filter(is_stale).select(*SITE_MONTH, "file_path", "size_bytes")
    expected = _build_expected_records(
        lookup_join(journal, stale, SITE_MONTH, "semi"), upload_format
    )
    actual = _read_actual_records(stale, folder, keep=SITE_MONTH).filter("is_row")
    excess = F.col("excess")
    differences = (
        union_by_name(
            expected.withColumn("excess", F.lit(-1)),
            actual.withColumn("excess", F.lit(1)),
        )
        .groupBy(*SITE_MONTH, "values")
        .agg(F.sum(excess).alias("excess"))
        .groupBy(*SITE_MONTH)
        .agg(F.sum(F.greatest(excess, F.lit(0))).alias("surplus_rows"))
    )
    surplus = F.coalesce("surplus_rows", "file_rows")
    return mismatches.join(differences, list(SITE_MONTH), "left").select(
        *SITE_MONTH,
        "problem",
        "journal_rows",
        "file_rows",
        (F.col("journal_rows") - F.col("file_rows") + surplus).alias("lacking_rows"),
        surplus.alias("surplus_rows"),
        "file_path",
    )


def _compare_checksums(
    journal: DataFrame,
    files: DataFrame,
    folder: str,
    upload_format: UploadFormat,
    exported_months: DataFrame | None,
) -> DataFrame:
    record_hash = F.xxhash64("values").cast("decimal(20,0)")
    is_row = F.col("is_row")
    journal_checksums = (
        _build_expected_records(journal, upload_format)
        .groupBy(*SITE_MONTH)
        .agg(
            F.count("*").alias("journal_rows"), F.sum(record_hash).alias("journal_sum")
        )
        .withColumn("file_path", upload_file_path())
    )
    file_checksums = (
        _read_actual_records(files, folder, keep=["file_path"])
        .groupBy("file_path")
        .agg(
            F.bool_and("is_sound").alias("is_readable"),
            F.count_if(is_row).alias("file_rows"),
            F.sum(F.when(is_row, record_hash)).alias("file_sum"),
        )
        .filter("is_readable")
    )
    sources = [
        journal_checksums,
        file_checksums,
        files.withColumnsRenamed({c: f"shown_{c}" for c in SITE_MONTH}),
    ]
    if exported_months is not None:
        sources.append(with_file_paths(exported_months))
    sources = union_by_name(*sources)
    problem = (
        F.when(F.col("size_bytes").isNull(), MISSING)
        .when(F.col("journal_rows").isNull(), ORPHAN)
        .when(F.col("file_rows").isNull(), UNREADABLE)
        .when(~F.col("journal_sum").eqNullSafe(F.col("file_sum")), STALE)
    )
    return (
        sources.groupBy("file_path")
        .agg(*[F.max(name).alias(name) for name in sources.drop("file_path").columns])
        .withColumns({c: F.coalesce(c, f"shown_{c}") for c in SITE_MONTH})
        .withColumn("problem", problem)
        .dropna(subset="problem")
        .fillna(0, ["journal_rows", "file_rows"])
    )


def _build_expected_records(
    journal: DataFrame, upload_format: UploadFormat
) -> DataFrame:
    upload_df = format_upload_rows(journal, upload_format, keep=SITE_MONTH)
    return upload_df.select(
        *SITE_MONTH, _normalize_fields([F.col(f.name).cast(f.dataType) for f in UPLOAD])
    )


def _read_actual_records(
    files: DataFrame, folder: str, keep: Sequence[str]
) -> DataFrame:
    """Parse upload files into normalized ``values``, one row per CSV record.

    ``is_row`` is false for the header, and ``is_sound`` marks records that pass validation.
    """
    text_cols = [
        unquote_field(F.get("fields", position)) for position in range(len(UPLOAD))
    ]
    amounts = {
        field.name: parse_amount_field(text)
        for field, text in zip(UPLOAD, text_cols)
        if field.dataType == MONEY
    }
    typed_cols = [
        F.col(name) if name in amounts else text
        for name, text in zip(UPLOAD.names, text_cols)
    ]
    is_row = F.col("record_no") > 0
    has_amounts = F.least(*[F.col(name).isNotNull() for name in amounts])
    is_header = F.array(*text_cols) == F.lit(list(UPLOAD_HEADERS.values()))
    is_valid = (F.size("fields") == len(UPLOAD)) & F.when(
        is_row, has_amounts
    ).otherwise(is_header)
    return (
        read_csv_records(files, upload_folder(folder), keep)
        .withColumn("fields", split_fields(F.col("record")))
        .withColumns(amounts)
        .select(
            *keep,
            _normalize_fields(typed_cols),
            is_row.alias("is_row"),
            is_valid.alias("is_sound"),
        )
    )


def _normalize_fields(fields: list[Column]) -> Column:
    """Build a string array in which nulls are empty and equal amounts are formatted identically."""
    return F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in fields]).alias(
        "values"
    )
