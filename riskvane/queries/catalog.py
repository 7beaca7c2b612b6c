"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskvane.queries import (
    explain,
    layers,
    loading,
    markets,
    panel,
    quality,
    revisions,
    series,
    streams,
    watchlists,
)

_QUERY_MODULES = (
    loading,
    layers,
    quality,
    revisions,
    explain,
    watchlists,
    series,
    panel,
    markets,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name. Each takes a session and a data directory, then optional arguments."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }
