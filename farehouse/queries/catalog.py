"""Look up query entry points by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farehouse.queries import gold, ingest, profiling, reports, runs, silver, streams


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name, in pipeline order."""
    return {
        name: function
        for module in (profiling, ingest, streams, silver, gold, reports, runs)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
