"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from capstrata.queries import (
    estimates,
    history,
    landing,
    loading,
    publishing,
    quality,
    streams,
    tiers,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in pipeline order."""
    return {
        name: member
        for module in (
            landing,
            tiers,
            quality,
            publishing,
            loading,
            streams,
            history,
            estimates,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
