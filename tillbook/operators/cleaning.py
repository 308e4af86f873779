"""Clean raw rows into sales lines that have an amount, a site and a business date."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import to_period
from tillbook.schemas import TIMESTAMP_NTZ, SALES_HEADERS, SHEET_LINES

NIGHTLY_PREFIX = "nightly-"


def project_sales(raw: DataFrame) -> DataFrame:
    """Select and cast the columns needed for posting. Accepts till headers or canonical names.

    The till's account column is dropped, because the item map always overrides it.
    """
    renamed = raw.withColumnsRenamed(
        {header: column for column, header in SALES_HEADERS.items()}
    )
    return renamed.select(
        *[F.col(field.name).cast(field.dataType) for field in SHEET_LINES]
    )


def has_amount() -> Column:
    return F.col("amount").isNotNull() & (F.col("amount") != 0)


def has_site_and_date() -> Column:
    return F.col("site").isNotNull() & F.col("end_date").isNotNull()


def drop_empty_amounts(sales: DataFrame) -> DataFrame:
    """Drop null and zero amounts. Tills also list unsold items, which need no account mapping."""
    return sales.filter(has_amount())


def assign_business_date(sales: DataFrame) -> DataFrame:
    """Add ``business_date``, the date of the sale regardless of its time of day."""
    return sales.withColumn("business_date", F.col("end_date").cast("date"))


def assign_period(df: DataFrame) -> DataFrame:
    """Add ``period``, the month of the business date."""
    return df.withColumn("period", to_period(F.col("business_date")))


def select_valid_lines(sales: DataFrame) -> DataFrame:
    """Return the lines with a nonzero amount, a site and a date, adding ``business_date``."""
    return assign_business_date(drop_empty_amounts(sales).filter(has_site_and_date()))


def invalid_lines(sales: DataFrame) -> DataFrame:
    """Return the lines that have a nonzero amount but are missing a site or a date."""
    return drop_empty_amounts(sales).filter(~has_site_and_date())


def assign_single_batch(sales: DataFrame, batch_id: str = "batch") -> DataFrame:
    """Assign all lines to one batch. Cross-file checks apply within a batch."""
    return sales.withColumn("batch_id", F.lit(batch_id))


def assign_nightly_batches(
    sales: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Assign one batch per arrival date, from ``start_date`` to ``end_date`` inclusive.

    Lines received outside that range are dropped. Batch ids sort chronologically.
    """
    received_at = F.col("received_at")
    if start_date:
        sales = sales.filter(received_at >= F.lit(start_date).cast(TIMESTAMP_NTZ))
    if end_date:
        sales = sales.filter(
            received_at < F.date_add(F.lit(end_date), 1).cast(TIMESTAMP_NTZ)
        )
    batch_date = received_at.cast("date").cast("string")
    return sales.withColumn("batch_id", F.concat(F.lit(NIGHTLY_PREFIX), batch_date))


def is_nightly(batch_id: str) -> bool:
    """Return whether ``batch_id`` has the format produced by ``assign_nightly_batches``."""
    return bool(re.fullmatch(rf"{NIGHTLY_PREFIX}\d{{4}}-\d\d-\d\d", batch_id))


def nightly_batch_date(batch_id: Column) -> Column:
    """Return the date of a nightly batch, or null for any other batch."""
    batch_date = F.substr(batch_id, F.lit(len(NIGHTLY_PREFIX) + 1)).try_cast("date")
    return F.when(batch_id.startswith(NIGHTLY_PREFIX), batch_date)
