"""Retail analytics queries, written as DataFrame transformations that do not modify tables."""
