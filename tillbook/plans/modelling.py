"""Jobs that run a model and record its evaluation metrics on held-out data."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.scratch import materialize
from tillbook.models.accounts import held_out_accuracy, suggest_accounts
from tillbook.models.takings import evaluate_forecasts, forecast_takings
from tillbook.sinks.ledger import Ledger

logger = logging.getLogger(__name__)


def suggest_and_score(
    sales: DataFrame, item_map: DataFrame, ledger: Ledger, batch_id: str
) -> DataFrame:
    """Suggest an account for each item name, and record the accuracy on the held-out names."""
    suggestions = materialize(suggest_accounts(sales, item_map))
    _record_metrics(held_out_accuracy(suggestions), ledger, f"accounts-{batch_id}")
    return suggestions


def forecast_and_score(sales: DataFrame, cutoff: date, ledger: Ledger) -> DataFrame:
    """Forecast the two weeks after ``cutoff``, and record the error on days that have actuals."""
    forecasts = materialize(forecast_takings(sales, cutoff))
    _record_metrics(evaluate_forecasts(forecasts), ledger, f"takings-{cutoff}")
    return forecasts.drop("baseline")


def _record_metrics(scores: DataFrame, ledger: Ledger, batch_id: str) -> None:
    """Log the single row of ``scores`` and store it unpivoted, with one row per metric."""
    metrics = scores.first().asDict()
    logger.info("%s: %s", batch_id, metrics)
    values = F.array(*[F.lit(value).cast("double") for value in metrics.values()])
    metric_columns = F.explode(F.map_from_arrays(F.lit(list(metrics)), values)).alias(
        "metric", "value"
    )
    ledger.model_scores.store(
        ledger.spark.range(1, numPartitions=1).select(metric_columns), batch_id
    )
