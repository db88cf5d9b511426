"""Registry of all named queries exposed by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordlean.plans import (
    corpora,
    exports,
    lookups,
    models,
    networks,
    saved_counts,
    sketches,
    streams,
    topics,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    exports,
    corpora,
    saved_counts,
    lookups,
    words,
    topics,
    networks,
    sketches,
    models,
    streams,
)

QUERIES: dict[str, Query] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
