"""Queries that diagnose unbalanced days and detect anomalies in balanced ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.findings import reconcile_days
from tillbook.plans.modelling import forecast_and_score
from tillbook.queries.workspace import create_ledger
from tillbook.reports import balancing, corrections, profiles
from tillbook.sources.dataset import Dataset


def explain_imbalances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual lines whose removal or sign reversal would balance their day."""
    return balancing.explain_imbalances(Dataset(spark, data_dir).sales)


def match_offsetting_days(
    spark: SparkSession, data_dir: str, within_days: int = 7
) -> DataFrame:
    """Find pairs of nearby days whose imbalances offset each other."""
    imbalances = reconcile_days(Dataset(spark, data_dir).sales)
    return balancing.match_offsetting_days(imbalances, within_days)


def unbalanced_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive unbalanced days for each site."""
    return balancing.find_unbalanced_streaks(
        reconcile_days(Dataset(spark, data_dir).sales)
    )


def propose_correcting_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely cause and a draft correcting entry for each unbalanced day."""
    data = Dataset(spark, data_dir)
    return corrections.propose_correcting_entries(data.sales, *data.maps, data.journal)


def flag_unusual_days(
    spark: SparkSession, data_dir: str, min_peers: int = 5, max_spreads: int = 6
) -> DataFrame:
    """Find site-days whose takings are outliers for that site and weekday."""
    return profiles.find_outlier_days(
        Dataset(spark, data_dir).sales, min_peers, max_spreads
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of line amounts for each account."""
    data = Dataset(spark, data_dir)
    return profiles.estimate_amount_quantiles(data.sales, data.item_map)


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct item names by site and month, by month and overall."""
    return profiles.estimate_distinct_items(Dataset(spark, data_dir).sales)


def forecast_site_takings(
    spark: SparkSession, data_dir: str, cutoff: date = date(2017, 11, 26)
) -> DataFrame:
    """Forecast each site's takings for the 14 days after ``cutoff``."""
    return forecast_and_score(
        Dataset(spark, data_dir).sales, cutoff, create_ledger(spark)
    )
