"""Query registry used by the CLI to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import (
    balancing,
    closing,
    coding,
    deliveries,
    files,
    live,
    posting,
    steps,
    upkeep,
)

QUERY_MODULES = (
    posting,
    upkeep,
    files,
    steps,
    deliveries,
    coding,
    balancing,
    closing,
    live,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
