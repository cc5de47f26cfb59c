"""Registry of predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from tillscope.queries import (
    health,
    identity,
    incremental,
    jobs,
    loading,
    models,
    pricing,
    profiling,
    promotions,
    scorecards,
)

_QUERY_MODULES = (
    loading,
    health,
    promotions,
    pricing,
    profiling,
    scorecards,
    identity,
    models,
    jobs,
    incremental,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_queries() -> str:
    """Return each query's name and docstring, one query per line."""
    return "\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items())
