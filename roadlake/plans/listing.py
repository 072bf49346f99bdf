"""Discovery of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadlake.plans import (
    charts,
    curated,
    downloads,
    ingestion,
    models,
    places,
    preprocessing,
    profiling,
    searches,
    serving,
    streams,
)

AREAS = (
    downloads,
    ingestion,
    preprocessing,
    serving,
    profiling,
    charts,
    places,
    searches,
    curated,
    streams,
    models,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
