"""Aggregate metrics collected during a write, without an extra pass over the data."""

import contextlib
import threading

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation

OBSERVATION_TIMEOUT_SECONDS = 30


class MetricsObserver:
    """Collect metrics on a DataFrame. Write ``self.rows``, then call ``observed`` to get them."""

    def __init__(self, df: DataFrame, *aggregates: Column):
        self._observation = Observation()
        self._plain_rows = df
        self._aggregates = aggregates
        self.rows = df.observe(self._observation, *aggregates)

    def observed(self) -> dict:
        """Return the metrics by name. Executor loss can double-count rows upstream of a shuffle.

        Spark reports no metrics for a subplan it finds to be empty, and may drop the metrics event
        under heavy load. In both cases, the metrics are recomputed.
        """
        metrics = {}

        def fetch_metrics() -> None:
            with contextlib.suppress(Py4JJavaError):
                metrics.update(self._observation.get)

        fetch_thread = threading.Thread(target=fetch_metrics, daemon=True)
        fetch_thread.start()
        fetch_thread.join(OBSERVATION_TIMEOUT_SECONDS)
        return metrics or self.recounted()

    def recounted(self) -> dict:
        """Compute the exact metrics in a separate pass."""
        return self._plain_rows.agg(*self._aggregates).first().asDict()
