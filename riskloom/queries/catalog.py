"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.queries import (
    evaluation,
    features,
    governance,
    history,
    intake,
    preparation,
    saved_models,
    scores,
    streams,
    training,
    tuning,
)

_MODULES = (
    preparation,
    features,
    history,
    training,
    tuning,
    saved_models,
    intake,
    streams,
    scores,
    evaluation,
    governance,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
