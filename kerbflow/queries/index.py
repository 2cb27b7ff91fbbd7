"""Registry of queries by name, used by the CLI and by tests that cover every query."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from kerbflow.queries import (
    bronze,
    dashboards,
    gold,
    jobs,
    landing,
    live,
    quality,
    questions,
    silver,
    studies,
    views,
)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# REPORTS read the tables as they are. QUERIES also includes those that build or update tables.
REPORTS = discover_queries(views, dashboards, quality, questions, studies)
QUERIES = discover_queries(jobs, landing, bronze, silver, gold, live) | REPORTS
