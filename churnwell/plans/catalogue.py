"""Lookup of predefined queries by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from churnwell.plans import (
    drift,
    evaluation,
    feature_store,
    features,
    ingestion,
    monitoring,
    preparation,
    release,
    scoring,
    streams,
    training,
    validation,
)

QUERY_MODULES = (
    ingestion,
    validation,
    features,
    feature_store,
    preparation,
    training,
    release,
    scoring,
    evaluation,
    drift,
    monitoring,
    streams,
)


def queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public DataFrame-returning functions, keyed by name and in pipeline order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] == "DataFrame"
    }
