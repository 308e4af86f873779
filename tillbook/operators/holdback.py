"""Identify the lines of a batch that must be quarantined instead of posted.

A *delivery* is the set of lines from one file for one site-day. Both file-level checks run on
deliveries, which are far fewer than lines, and only the few that fail are joined back to the lines.
All functions expect a ``batch_id`` column and validate each batch independently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.scratch import materialize
from tillbook.distributed.selective import sparse_lookup_join
from tillbook.operators import cleaning
from tillbook.schemas import SITE_DAY

INVALID_ROW = "invalid_row"
MULTIPLE_SITES = "multiple_sites"
MULTIPLE_FILES = "multiple_files"

BATCH_FILE_KEY = ("batch_id", "source_file")
BATCH_DAY_KEY = ("batch_id", *SITE_DAY)
DELIVERY_KEY = (*BATCH_FILE_KEY, *SITE_DAY)


def validate_deliveries(
    deliveries: DataFrame, one_site_per_file: bool = True
) -> DataFrame:
    """Add each delivery's quarantine ``reason``, or null if it passes validation.

    ``site_count`` is set when the file contains multiple sites. ``file_count`` is set when the
    site-day appears in multiple files, which makes the correct one ambiguous. ``deliveries`` may
    contain multiple rows per delivery and is scanned three times.
    """
    multi_site_files = (
        deliveries.groupBy(*BATCH_FILE_KEY)
        .agg(F.count_distinct("site").alias("site_count"))
        .filter((F.col("site_count") > 1) & F.lit(one_site_per_file))
    )
    multi_file_days = (
        deliveries.groupBy(*BATCH_DAY_KEY)
        .agg(F.count_distinct("source_file").alias("file_count"))
        .filter(F.col("file_count") > 1)
    )
    validated = lookup_join(
        deliveries, multi_site_files, BATCH_FILE_KEY, spread_by=SITE_DAY
    )
    validated = lookup_join(
        validated, multi_file_days, BATCH_DAY_KEY, spread_by=["source_file"]
    )
    reason = F.when(F.col("site_count").isNotNull(), MULTIPLE_SITES).when(
        F.col("file_count").isNotNull(), MULTIPLE_FILES
    )
    return validated.withColumn("reason", reason)


def is_quarantined() -> Column:
    return F.col("reason").isNotNull()


def mark_final(validated: DataFrame) -> DataFrame:
    """Add ``is_final``: whether a delivery is valid and no later batch reposts its site-day."""
    # A site-day has at most one valid delivery per batch. Quarantined deliveries are unbounded, so
    # they go to separate window partitions to avoid skew.
    day_window = Window.partitionBy(
        *SITE_DAY, F.when(is_quarantined(), F.col("source_file"))
    )
    is_latest = F.col("batch_id") == F.max("batch_id").over(day_window)
    return validated.withColumn("is_final", ~is_quarantined() & is_latest)


def held_lines(sales: DataFrame, one_site_per_file: bool = True) -> DataFrame:
    """Return quarantined lines unchanged, with a ``reason``. Empty amounts are excluded."""
    return select_quarantined_lines(
        sales,
        build_validated_deliveries(
            cleaning.select_valid_lines(sales), one_site_per_file
        ),
    )


def select_quarantined_lines(sales: DataFrame, validated: DataFrame) -> DataFrame:
    """Like ``held_lines``, but reuse the already ``validated`` deliveries of ``sales``."""
    quarantined = validated.filter(is_quarantined())
    lines = cleaning.assign_business_date(cleaning.drop_empty_amounts(sales))
    reason = F.when(cleaning.has_site_and_date(), F.col("reason")).otherwise(
        INVALID_ROW
    )
    return (
        sparse_lookup_join(
            lines, quarantined.select(*DELIVERY_KEY, "reason"), DELIVERY_KEY
        )
        .withColumn("reason", reason)
        .filter(is_quarantined())
        .drop("business_date")
    )


def build_validated_deliveries(
    lines: DataFrame, one_site_per_file: bool = True
) -> DataFrame:
    """Extract the distinct deliveries from valid ``lines`` and apply ``validate_deliveries``."""
    return validate_deliveries(
        materialize(lines.select(*DELIVERY_KEY).distinct()), one_site_per_file
    )
