"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import queries as analytics
from chartlake.jobs import queries as jobs
from chartlake.models import queries as models
from chartlake.plans import queries as plans
from chartlake.quality import queries as quality
from chartlake.streaming import queries as streaming

# Takes a session and a directory of source tables.
Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    return {
        name: function
        for module in (jobs, plans, quality, streaming, analytics, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
