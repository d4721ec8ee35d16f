"""Query discovery, used by the CLI to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.queries import (
    audit,
    conversion,
    estimates,
    forecast,
    friends,
    income,
    reconciliation,
    report,
    spending,
    streams,
    sync,
)

_QUERY_MODULES = (
    sync,
    income,
    conversion,
    reconciliation,
    friends,
    forecast,
    report,
    spending,
    audit,
    estimates,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
