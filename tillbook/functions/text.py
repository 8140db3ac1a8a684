"""String collation. Comparisons are exact unless the caller opts in to case and accent folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collate


def fold_case_and_accents(column: str) -> Column:
    """Collate a column so comparisons and grouping ignore case, accents and Unicode normal form.

    Spaces and punctuation remain significant. Many SQL databases compare this way by default.
    """
    return collate(column, "UNICODE_CI_AI")
