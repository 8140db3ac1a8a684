"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write tables accept a ``target`` store location, which defaults to a new directory
under the session's shared directory. Most queries have a ``<NAME>_SQL`` constant with equivalent
DuckDB SQL, which documents the query and serves as the reference implementation in tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.queries import (
    changes,
    customers,
    estimates,
    ingest,
    integrity,
    normalization,
    orders,
    sales,
    selection,
    shop,
    streams,
)

QUERY_MODULES = (
    ingest,
    normalization,
    integrity,
    changes,
    selection,
    sales,
    orders,
    customers,
    shop,
    streams,
    estimates,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
