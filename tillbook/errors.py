"""Exceptions that callers may want to handle."""


class TillbookError(RuntimeError):
    """Base class for Tillbook exceptions."""


class ReconciliationError(TillbookError):
    """A job's output rows do not reconcile with its input rows."""


class UnknownTableError(TillbookError):
    """The requested table does not exist in this version of the store."""


class ConcurrentWriteError(TillbookError):
    """Another writer published a version of the store first."""


class DestinationExistsError(TillbookError):
    """The destination already contains data, which the write mode does not allow."""
