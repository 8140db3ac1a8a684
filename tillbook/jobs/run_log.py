"""Log each job run on a store, for monitoring.

The log is kept outside the versioned data because a failed run publishes no version.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tillbook.errors import TillbookError
from tillbook.sources import files
from tillbook.sources.store import Store

logger = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = (
    "job string, started_at timestamp, seconds double, outcome string, "
    "figures map<string, bigint>, error string"
)


@contextmanager
def logged_run(store: Store, job: str) -> Iterator[Counter[str]]:
    """Log the enclosed block's outcome, duration and any metrics added to the yielded counter."""
    started_at = datetime.now(timezone.utc)
    metrics = Counter()
    status = {"outcome": "succeeded"}
    try:
        yield metrics
    except BaseException as error:
        status = {"outcome": "failed", "error": f"{type(error).__name__}: {error}"}
        raise
    finally:
        seconds = (datetime.now(timezone.utc) - started_at).total_seconds()
        entry = {"job": job, "started_at": started_at.isoformat(), "seconds": seconds}
        payload = json.dumps({**entry, **status, "figures": metrics})
        logger.info("%s: %s", store.root, payload)
        files.create_text_file(
            store.spark, store.locate(f"runs/{uuid.uuid4().hex}.json"), payload
        )


def read_runs(store: Store) -> DataFrame:
    """Return all logged runs, latest first."""
    if not files.exists(store.spark, store.locate("runs")):
        raise TillbookError(f"nothing was ever loaded into {store.root}")
    entries = store.spark.read.json(
        store.locate("runs"), _RUN_LOG_SCHEMA, pathGlobFilter="*.json"
    )
    return entries.orderBy("started_at", ascending=False)
