"""Data sources and sinks: tables, landing folders, stores and scratch space."""
