"""Format aggregates as a report with the columns ``section``, ``label`` and ``figure``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    inline,
    lit,
    struct,
    when,
)


class Section(NamedTuple):
    """A report section showing the metric column ``figure`` for rows matching the ``rows`` filter.

    Rows are sorted by ``order`` if given, otherwise by the metric in descending order.
    """

    name: str
    rows: Column
    figure: str
    order: Column | None = None


def build_report(aggregates: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Build the report sections, in the given order, from aggregates with a ``label`` column."""
    entries = []
    for position, section in enumerate(sections):
        metric = col(section.figure).cast("double")
        sort_key = -metric if section.order is None else section.order.cast("double")
        entry = struct(
            lit(position).alias("position"),
            lit(section.name).alias("section"),
            metric.alias("figure"),
            sort_key.alias("order"),
        )
        entries.append(when(section.rows, entry))
    return (
        aggregates.select("label", inline(array_compact(array(*entries))))
        .orderBy("position", asc_nulls_last("order"), "label")
        .select("section", "label", "figure")
    )
