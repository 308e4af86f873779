"""Reports on files delivered by sites: control totals, overlaps, late arrivals and gaps."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.components import connected_components
from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.running import with_row_number
from tillbook.distributed.scratch import materialize
from tillbook.functions.money import debit_and_credit_totals, total
from tillbook.operators import cleaning
from tillbook.operators.holdback import (
    BATCH_FILE_KEY,
    validate_deliveries,
    is_quarantined,
)
from tillbook.schemas import SITE_DAY, SITE_MONTH


def find_multi_site_files(sales: DataFrame) -> DataFrame:
    """Find files whose valid lines span multiple sites, with a sorted list of those ``sites``."""
    return (
        cleaning.select_valid_lines(sales)
        .select("source_file", "site")
        .distinct()
        .groupBy("source_file")
        .agg(
            F.count("*").alias("site_count"),
            F.sort_array(F.collect_list("site")).alias("sites"),
        )
        .filter(F.col("site_count") > 1)
    )


def find_multi_file_days(sales: DataFrame) -> DataFrame:
    """Find site-days delivered in multiple files, numbering each ``version`` oldest first."""
    deliveries = materialize(
        cleaning.select_valid_lines(sales)
        .groupBy(*SITE_DAY, "source_file")
        .agg(
            F.max("received_at").alias("received_at"),
            F.count("*").alias("line_count"),
            F.sum("amount").alias("net"),
        )
    )
    multi_file_days = (
        deliveries.groupBy(*SITE_DAY)
        .agg(F.count("*").alias("file_count"))
        .filter(F.col("file_count") > 1)
    )
    versions = lookup_join(
        deliveries, multi_file_days, SITE_DAY, "inner", spread_by=["source_file"]
    )
    return with_row_number(
        versions, "version", SITE_DAY, ["received_at", "source_file"]
    ).select(
        *SITE_DAY,
        "source_file",
        "file_count",
        "version",
        "received_at",
        "line_count",
        "net",
    )


def file_control_totals(sales: DataFrame, one_site_per_file: bool = True) -> DataFrame:
    """Return per-file line counts and totals by posting status, treating ``sales`` as one batch."""
    is_valid = cleaning.has_amount() & cleaning.has_site_and_date()
    # Empty and invalid lines get a null site-day, which excludes them from both delivery checks.
    site_day_columns = [
        F.when(is_valid, F.col(column)).alias(column) for column in SITE_DAY
    ]
    delivery_totals = materialize(
        cleaning.assign_business_date(cleaning.assign_single_batch(sales))
        .groupBy(
            *BATCH_FILE_KEY,
            *site_day_columns,
            cleaning.has_amount().alias("has_amount"),
        )
        .agg(F.count("*").alias("lines"), *debit_and_credit_totals())
    )
    status = (
        F.when(~F.col("has_amount"), "empty")
        .when(F.col("site").isNull(), "invalid")
        .when(is_quarantined(), "held")
        .otherwise("posted")
    )
    status_counts = [
        F.sum(F.when(status == name, F.col("lines")).otherwise(0)).alias(
            f"{name}_lines"
        )
        for name in ("empty", "invalid", "held", "posted")
    ]
    return (
        validate_deliveries(delivery_totals, one_site_per_file)
        .groupBy("source_file")
        .agg(
            F.sum("lines").alias("lines_read"),
            *status_counts,
            total("debit", where=status == "posted").alias("posted_debit"),
            total("credit", where=status == "posted").alias("posted_credit"),
            total(F.col("credit") - F.col("debit"), status != "posted").alias(
                "unposted_amount"
            ),
        )
    )


def summarize_late_deliveries(sales: DataFrame, allowed_lag_days: int = 7) -> DataFrame:
    """Summarize first-arrival lag and count late and resent days, per site and month."""
    daily_arrivals = (
        cleaning.select_valid_lines(sales)
        .groupBy(*SITE_DAY)
        .agg(
            F.min("received_at").alias("arrival"),
            F.count_distinct("source_file").alias("files"),
        )
    )
    lag_days = F.datediff(F.col("arrival").cast("date"), "business_date")
    return (
        cleaning.assign_period(daily_arrivals)
        .groupBy(*SITE_MONTH)
        .agg(
            F.count("*").alias("day_count"),
            F.count_if(lag_days > allowed_lag_days).alias("late_days"),
            F.count_if(F.col("files") > 1).alias("resent_days"),
            F.max(lag_days).alias("max_lag_days"),
            F.avg(lag_days).alias("mean_lag_days"),
        )
    )


def find_missing_site_days(
    sales: DataFrame, journal: DataFrame, as_of: date
) -> DataFrame:
    """Find date ranges missing from both inputs, from each site's first date through ``as_of``.

    Gaps are derived from adjacent reported dates, so no date spine is generated. Each window
    partition holds one row per date of a single site.
    """
    reported_days = union_by_name(
        cleaning.select_valid_lines(sales).select(*SITE_DAY), journal.select(*SITE_DAY)
    )
    next_date = F.lead("business_date").over(
        Window.partitionBy("site").orderBy("business_date")
    )
    return (
        reported_days.filter(F.col("business_date") <= as_of)
        .distinct()
        .select(
            "site",
            F.date_add("business_date", 1).alias("gap_start"),
            F.coalesce(F.date_sub(next_date, 1), F.lit(as_of)).alias("gap_end"),
        )
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
        .withColumn("still_open", F.col("gap_end") == as_of)
        .filter(F.col("missing_days") > 0)
    )


def find_overlapping_file_groups(sales: DataFrame) -> DataFrame:
    """Group files that share site-days, directly or transitively.

    Each file is linked only to the first file of a site-day, which avoids all-pairs edges.
    """
    lines = cleaning.select_valid_lines(sales)
    deliveries = materialize(lines.select(*SITE_DAY, "source_file").distinct())
    multi_file_days = materialize(
        deliveries.groupBy(*SITE_DAY)
        .agg(F.min("source_file").alias("neighbour"), F.count("*").alias("files"))
        .filter(F.col("files") > 1)
    )
    edges = lookup_join(
        deliveries, multi_file_days, SITE_DAY, "inner", spread_by=["source_file"]
    )
    file_components = connected_components(
        edges.select(F.col("source_file").alias("node"), "neighbour")
    )

    days_by_first_file = multi_file_days.groupBy(
        F.col("neighbour").alias("node")
    ).count()
    group_stats = (
        file_components.join(days_by_first_file, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_file"),
            F.count("*").alias("file_count"),
            F.sum("count").alias("contested_days"),
        )
    )
    grouped_files = lookup_join(
        file_components, group_stats, ["component"], "inner", spread_by=["node"]
    )
    return grouped_files.withColumnRenamed("node", "source_file").drop("component")
