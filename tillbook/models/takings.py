"""Forecast each site's daily takings, so that days not yet delivered can be accrued at the close.

A forecast is the site's recent level times a chain-wide weekday factor. Both are estimated on a
log scale from clipped deviations, which makes them robust to outliers such as a duplicated file or
a ten-digit data entry error.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.scratch import materialize
from tillbook.reports.profiles import daily_takings
from tillbook.schemas import SITE_DAY

HALF_LIFE_DAYS = 28
WEEKDAY_CLIP = 1.5
LEVEL_CLIP = 0.7


def forecast_takings(
    sales: DataFrame, cutoff: date, horizon_days: int = 14, min_history_days: int = 14
) -> DataFrame:
    """Return a ``forecast`` per site and date after ``cutoff``, trained only on dates up to it.

    ``actual`` is the date's takings, if known, and ``baseline`` is the site's historical median,
    used as a benchmark. Sites with fewer than ``min_history_days`` of history are omitted.
    """
    daily_totals = materialize(daily_takings(sales))
    site_window = Window.partitionBy("site")
    history = (
        daily_totals.filter(F.col("business_date") <= cutoff)
        .withColumn("history_days", F.count("*").over(site_window))
        .filter(F.col("history_days") >= min_history_days)
        .withColumn("size", F.log1p("takings"))
        .withColumn("deviation", F.col("size") - F.median("size").over(site_window))
    )
    weekday_effect = _weekday_effect(history)
    weight = F.pow(0.5, F.datediff(F.lit(cutoff), "business_date") / HALF_LIFE_DAYS)
    drift = _clip(F.col("size") - F.col("typical"), LEVEL_CLIP)
    levels = (
        history.withColumn("size", F.col("size") - weekday_effect)
        .withColumn("typical", F.median("size").over(site_window))
        .groupBy("site")
        .agg(
            (F.max("typical") + F.sum(weight * drift) / (F.sum(weight) + 1)).alias(
                "level"
            ),
            F.median("takings").alias("baseline"),
        )
    )
    dates = F.sequence(
        F.date_add(F.lit(cutoff), 1), F.date_add(F.lit(cutoff), horizon_days)
    )
    forecast = F.round(
        F.greatest(F.expm1(F.col("level") + weekday_effect), F.lit(0.0)), 2
    )
    return (
        levels.withColumn("business_date", F.explode(dates))
        .join(
            daily_totals.filter(F.col("business_date") > cutoff), list(SITE_DAY), "left"
        )
        .select(
            *SITE_DAY,
            F.col("takings").alias("actual"),
            forecast.alias("forecast"),
            "baseline"
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row of model and baseline median absolute errors over dates with actuals."""

    def median_error(estimate_col: str) -> Column:
        return F.percentile_approx(F.abs(F.col(estimate_col) - F.col("actual")), 0.5)

    return forecasts.agg(
        F.count("actual").alias("known_days"),
        median_error("forecast").alias("median_error"),
        median_error("baseline").alias("baseline_median_error"),
    )


def _weekday_effect(history: DataFrame) -> Column:
    """Return the mean clipped deviation from the site median for the row's weekday, chain-wide."""
    weekday = F.weekday("business_date")
    deviation = _clip(F.col("deviation"), WEEKDAY_CLIP)
    effects = history.agg(
        *[F.avg(F.when(weekday == day, deviation)) for day in range(7)]
    ).first()
    return F.lit([round(effect or 0.0, 6) for effect in effects])[weekday]


def _clip(value: Column, limit: float) -> Column:
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))
