"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans import (
    analytics,
    dimensions,
    estimates,
    facts,
    incremental,
    ingest,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    ingest,
    facts,
    dimensions,
    reports,
    quality,
    incremental,
    analytics,
    streams,
    estimates,
)


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the `AREAS` modules as a query, keyed by name."""
    return {
        name: function
        for module in AREAS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
