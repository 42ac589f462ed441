"""Look up the predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from botsieve.plans import (
    backtests,
    detection,
    detectors,
    estimates,
    logs,
    models,
    registry,
    reports,
    streams,
    topic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    detectors,
    detection,
    streams,
    logs,
    topic,
    registry,
    backtests,
    reports,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the ``<NAME>_SQL`` constant from the query's module, or ``None`` if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
