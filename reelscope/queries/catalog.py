"""Discovery of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelscope.queries import (
    channels,
    dashboard,
    estimates,
    learning,
    loads,
    pages,
    reports,
    sentiment,
    streams,
    tags,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    pages,
    loads,
    sentiment,
    reports,
    dashboard,
    channels,
    tags,
    estimates,
    learning,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules that take a `data_dir` parameter, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
