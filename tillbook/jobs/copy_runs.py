"""Copy landing folder records to a destination using a given write mode, and log each run."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, from_json, length, lit, zeroifnull

from tillbook.errors import DestinationExistsError
from tillbook.jobs import ingest
from tillbook.jobs.run_log import logged_run
from tillbook.plans.deliveries import EXTRA_FIELDS, with_raw_columns
from tillbook.sources.exports import ExportDestination
from tillbook.sources.landing import LandingFolder
from tillbook.sources.scratch import own_scratch

logger = logging.getLogger(__name__)

COPY_RUNS = "copy_runs"
WRITTEN = "written"
SKIPPED = "skipped"
FAILED = "failed"


def copy_to(
    landing: LandingFolder,
    destination: ExportDestination,
    mode: str = "error",
    header: Sequence[str] = ingest.SALES_HEADER,
) -> str:
    """Copy all records from valid files to ``destination`` using ``mode``, and return the outcome.

    The run is logged in the destination's ``copy_runs`` table with the destination's resulting row
    and character counts. If ``mode`` disallows the write, return ``failed`` instead of raising.
    """
    store = destination.store
    with logged_run(store, f"copy ({mode})") as metrics, own_scratch(store.spark):
        records_df = with_raw_columns(ingest.read_data_records(landing, header), header)
        source_df = records_df.select(*ingest.DELIVERY_ORDER, *header, EXTRA_FIELDS)
        try:
            rows_written = destination.write(source_df, mode)
            outcome = SKIPPED if rows_written is None else WRITTEN
        except DestinationExistsError as error:
            logger.error("%s", error)
            rows_written, outcome = None, FAILED
        metrics.update({outcome: 1, "rows_written": rows_written or 0})

        draft = store.draft()
        draft.progress[COPY_RUNS] = draft.progress.get(COPY_RUNS, 0) + 1
        row_text = concat_ws("", *header, from_json(EXTRA_FIELDS, "array<string>"))
        log_entry_df = destination.read().select(
            lit(draft.progress[COPY_RUNS]).alias("run_no"),
            lit(mode).alias("write_mode"),
            lit(outcome).alias("outcome"),
            lit(rows_written or 0).cast("long").alias("rows_written"),
            count("*").alias("rows_after"),
            zeroifnull(F.sum(length(row_text))).alias("chars_after"),
        )
        draft.append(COPY_RUNS, log_entry_df)
        draft.publish()
    return outcome
