"""Tillbook: load, validate and analyse retail sales and shop orders with Apache Spark."""

from tillbook.session import build_session
from tillbook.sources.store import Store

__all__ = ["Store", "build_session", "rank_customers"]


def __getattr__(name: str):
    # Import lazily: the queries pull in Spark ML and pandas, which Python workers need not load.
    if name == "rank_customers":
        from tillbook.queries.customers import rank_customers

        return rank_customers
    raise AttributeError(f"module {__name__!r} has no attribute {name!r}")
