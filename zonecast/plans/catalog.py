"""Catalog of named queries for the CLI and other tools."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from zonecast.plans import (
    baselines,
    demand,
    features,
    forecasts,
    ingest,
    live,
    messages,
    training,
    zones,
)

MODULES = (
    ingest,
    messages,
    demand,
    zones,
    features,
    baselines,
    training,
    forecasts,
    live,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
