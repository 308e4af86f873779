"""Report a batch's data quality issues as rows. Findings inform bookkeepers and never block a run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import union_by_name
from tillbook.functions.labels import format_imbalance_message
from tillbook.functions.money import round_to_cents
from tillbook.operators.cleaning import select_valid_lines
from tillbook.operators.holdback import (
    BATCH_DAY_KEY,
    BATCH_FILE_KEY,
    INVALID_ROW,
    MULTIPLE_FILES,
    MULTIPLE_SITES,
    is_quarantined,
)
from tillbook.schemas import FINDINGS, LINE_KEY, SITE_DAY

UNBALANCED_DAY = "unbalanced_day"
UNMAPPED_ITEM = "unmapped_item"
UNMAPPED_SITE = "unmapped_site"
PASSED_OVER = "passed_over"


def filter_unbalanced_days(daily_totals: DataFrame) -> DataFrame:
    """Return the days whose ``net``, rounded to cents, is nonzero, with ``amount, message``."""
    message = format_imbalance_message(F.col("business_date"), F.col("amount"))
    rounded = daily_totals.withColumn("amount", round_to_cents("net")).drop("net")
    return rounded.filter(F.col("amount") != 0).withColumn("message", message)


def reconcile_days(sales: DataFrame) -> DataFrame:
    """Return the site-days whose lines, across all files, do not net to zero."""
    return filter_unbalanced_days(
        select_valid_lines(sales).groupBy(*SITE_DAY).agg(F.sum("amount").alias("net"))
    )


def collect_findings(
    invalid_rows: DataFrame,
    deliveries: DataFrame,
    unmapped_items: DataFrame,
    unmapped_sites: DataFrame,
) -> DataFrame:
    """Return one row per finding and batch.

    ``deliveries`` must already be validated and include ``net``. Quarantined deliveries skip the
    balance check, since they have to be resent anyway. Deliveries with a ``holder`` were skipped
    because that later batch has already posted their day.
    """
    postable = deliveries.filter(~is_quarantined())
    multi_file_days = (
        deliveries.select(*BATCH_DAY_KEY, "file_count").dropna().distinct()
    )

    missing_fields = F.concat_ws(
        " and no ",
        F.when(F.isnull("site"), "site"),
        F.when(F.isnull("business_date"), "date"),
    )
    day = F.col("business_date").cast("string")
    findings = [
        _build_findings(
            INVALID_ROW,
            invalid_rows,
            LINE_KEY,
            F.format_string(
                "Line %d of %s has no %s", "line_no", "source_file", missing_fields
            ),
        ),
        _build_findings(
            MULTIPLE_SITES,
            _find_multi_site_files(deliveries),
            ["source_file"],
            F.format_string(
                "Number of Sites Error: %d in %s: %s",
                "site_count",
                "source_file",
                "sites",
            ),
        ),
        _build_findings(
            MULTIPLE_FILES,
            multi_file_days,
            SITE_DAY,
            F.format_string(
                "More than one file found: %d for %s on %s", "file_count", "site", day
            ),
        ),
        _build_findings(
            UNBALANCED_DAY,
            filter_unbalanced_days(postable),
            [*SITE_DAY, "amount"],
            F.col("message"),
        ),
        _build_findings(
            UNMAPPED_ITEM,
            unmapped_items,
            ["item_name"],
            F.concat(
                F.lit("No account for "),
                F.coalesce("item_name", F.lit("unnamed lines")),
            ),
        ),
        _build_findings(
            UNMAPPED_SITE,
            unmapped_sites,
            ["site"],
            F.concat(F.lit("No code for "), "site"),
        ),
    ]
    if "holder" in deliveries.columns:
        message = F.format_string(
            "%s on %s stays as %s posted it", "site", day, "holder"
        )
        findings.append(
            _build_findings(
                PASSED_OVER, deliveries.dropna(subset="holder"), SITE_DAY, message
            )
        )
    return union_by_name(*findings).select(*FINDINGS.names)


def _find_multi_site_files(deliveries: DataFrame) -> DataFrame:
    """Return the files that contain multiple sites, with the site names listed in ``sites``."""
    return (
        deliveries.dropna(subset="site_count")
        .groupBy(*BATCH_FILE_KEY, "site_count")
        .agg(F.concat_ws(", ", F.sort_array(F.collect_set("site"))).alias("sites"))
    )


def _build_findings(
    kind: str, df: DataFrame, columns: Sequence[str], message: Column
) -> DataFrame:
    return df.select(
        "batch_id", F.lit(kind).alias("kind"), *columns, message.alias("message")
    )
