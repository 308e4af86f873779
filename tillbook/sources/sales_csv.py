"""Read sales lines from CSV till exports. Invalid records are flagged without rejecting the file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.scratch import materialize
from tillbook.functions.csv_text import parse_amount_field, split_fields, unquote_field
from tillbook.schemas import TIMESTAMP_NTZ, SALES_HEADERS
from tillbook.sources.csv_records import read_csv_records
from tillbook.sources.folder import Folder, list_files

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def scan_sales_csv(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return one sales line per data record, with validation errors in a ``problem`` column.

    A record flagged ``field_count``, ``bad_amount`` or ``bad_date`` keeps its file and line number,
    but its values are null. A file that is not CSV, or that lacks one of the four required headers,
    produces a single row with line number 0, flagged ``bad_file``.
    """
    files = materialize(list_files(spark, folder)).withColumn(
        "source_file", F.col("file_path")
    )
    fields = split_fields(F.col("record")).alias("fields")
    records = materialize(read_csv_records(files, folder, keep=["source_file"]))
    records = records.select("source_file", F.col("record_no").alias("line_no"), fields)
    layouts = _parse_header_layouts(records.filter("line_no = 0"))
    layouts = materialize(
        files.select("source_file").join(layouts, "source_file", "left")
    )
    lines = lookup_join(
        records.filter("line_no > 0"), layouts.dropna(), ["source_file"], "inner"
    )
    bad_files = layouts.filter(F.col("field_count").isNull()).select(
        "source_file", F.lit(0).alias("line_no"), F.lit("bad_file").alias("problem")
    )
    return union_by_name(_cast_lines(lines), bad_files)


def _parse_header_layouts(headers: DataFrame) -> DataFrame:
    """Return the field count and header positions of each file with all four required headers."""
    header_names = F.transform("fields", unquote_field)
    positions = {
        f"{column}_at": F.array_position(header_names, header).cast("int")
        for column, header in SALES_HEADERS.items()
    }
    return (
        headers.withColumns(positions)
        .filter(F.least(*positions) > 0)
        .select("source_file", F.size("fields").alias("field_count"), *positions)
    )


def _cast_lines(lines: DataFrame) -> DataFrame:
    def get_field(column: str) -> Column:
        return unquote_field(F.try_element_at("fields", f"{column}_at"))

    def is_malformed(column: str) -> Column:
        return get_field(column).isNotNull() & F.col(column).isNull()

    parsed_columns = {
        "site": get_field("site"),
        "end_date": _parse_timestamp(get_field("end_date")),
        "item_name": get_field("item_name"),
        "amount": parse_amount_field(get_field("amount")),
    }
    validation_error = (
        F.when(F.size("fields") != F.col("field_count"), "field_count")
        .when(is_malformed("amount"), "bad_amount")
        .when(is_malformed("end_date"), "bad_date")
    )
    validated_columns = [
        F.when(F.col("problem").isNull(), F.col(column)).alias(column)
        for column in parsed_columns
    ]
    lines = lines.withColumns(parsed_columns).withColumn("problem", validation_error)
    return lines.select("source_file", "line_no", *validated_columns, "problem")


def _parse_timestamp(text: Column) -> Column:
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_NTZ))
