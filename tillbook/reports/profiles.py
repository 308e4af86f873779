"""Data profiling and outlier detection for sales lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import to_period
from tillbook.functions.money import credit, difference, safe_divide, total
from tillbook.operators.cleaning import drop_empty_amounts, select_valid_lines
from tillbook.operators.mapping import lookup_item_codes
from tillbook.schemas import MONEY, SITE_DAY

# These sketch sizes give a quantile rank error of about 0.0002 and a distinct count standard
# error under 1%.
QUANTILE_SKETCH_SIZE = 16_384
DISTINCT_SKETCH_BITS = 14


def daily_takings(sales: DataFrame) -> DataFrame:
    """Return ``takings``, the sum of positive amounts, for each site-day with valid lines."""
    takings = total(credit(F.col("amount")))
    return select_valid_lines(sales).groupBy(*SITE_DAY).agg(takings.alias("takings"))


def estimate_amount_quantiles(
    sales: DataFrame,
    item_map: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of line amounts per account using mergeable KLL sketches.

    Amounts are scaled to integer ten-thousandths, so each result is exactly an input amount.
    """
    scale_factor = 10**MONEY.scale
    sketch = F.kll_sketch_agg_bigint(
        (F.col("amount") * scale_factor).cast("long"), QUANTILE_SKETCH_SIZE
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([pct / 100 for pct in percentiles])
    )
    return (
        lookup_item_codes(drop_empty_amounts(sales), item_map)
        .groupBy("gl_account")
        .agg(F.count("*").alias("line_count"), quantiles.alias("units"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("gl_account", "line_count", F.inline(F.arrays_zip("pct", "units")))
        .withColumn(
            "amount", (F.col("units").cast("decimal(19,0)") / scale_factor).cast(MONEY)
        )
        .select("gl_account", "pct", "line_count", "amount")
    )


def estimate_distinct_items(sales: DataFrame) -> DataFrame:
    """Estimate distinct item name counts at the ``site_period``, ``period`` and ``all`` levels.

    The input is scanned once. Higher rollup levels merge the lowest level's HyperLogLog sketches.
    """
    # Hash the names first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("item_name"), DISTINCT_SKETCH_BITS)
    level = (
        F.when(F.grouping("period") == 1, "all")
        .when(F.grouping("site") == 1, "period")
        .otherwise("site_period")
    )
    return (
        select_valid_lines(sales)
        .filter(F.col("item_name").isNotNull())
        .groupBy("site", F.trunc("business_date", "month").alias("month"))
        .agg(F.count("*").alias("lines"), sketch.alias("sketch"))
        .withColumn("period", to_period(F.col("month")))
        .rollup("period", "site")
        .agg(
            level.alias("level"),
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("item_count"),
        )
        .select("level", "site", "period", "line_count", "item_count")
    )


def find_outlier_days(
    sales: DataFrame, min_samples: int = 5, mad_threshold: int = 6
) -> DataFrame:
    """Find site-days whose takings are outliers for that site and weekday.

    ``usual`` is the median and ``spread`` is the median absolute deviation (MAD), both of which are
    robust to outliers. Each window partition holds one row per week of a single site.
    """
    weekday_window = Window.partitionBy("site", "weekday")

    def lower_median(value: Column) -> Column:
        row_number = F.row_number().over(weekday_window.orderBy(value))
        return F.when(row_number == F.ceil(F.col("peers") / 2), value)

    deviation = difference("takings", "usual")
    return (
        daily_takings(sales)
        .withColumn("weekday", F.weekday("business_date"))
        .withColumn("peers", F.count("*").over(weekday_window))
        .filter(F.col("peers") >= min_samples)
        .withColumn("usual", lower_median(F.col("takings")))
        .withColumn("usual", F.max("usual").over(weekday_window))
        .withColumn("spread", lower_median(F.abs(deviation)))
        .withColumn("spread", F.max("spread").over(weekday_window))
        .filter(
            (F.col("spread") > 0) & (F.abs(deviation) > F.col("spread") * mad_threshold)
        )
        .withColumn("score", safe_divide(deviation, F.col("spread")))
        .select(*SITE_DAY, "takings", "usual", "spread", "score")
    )
