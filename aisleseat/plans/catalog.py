"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aisleseat.plans import (
    baskets,
    classifiers,
    estimates,
    features,
    ingest,
    label_quality,
    ratings,
    streams,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    ratings,
    features,
    classifiers,
    label_quality,
    topics,
    baskets,
    estimates,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public DataFrame-returning functions in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.get_annotations(member)["return"] == "DataFrame"
    }
