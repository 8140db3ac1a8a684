"""Write a stream to a store with exactly-once semantics.

Spark may replay the last micro-batch after a restart. The batch ID is committed in the same version
as the data, so replays can be detected. The checkpoint is kept inside the store so that both
progress records stay together. Like any writer, a stream needs exclusive write access to the store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.errors import TillbookError
from tillbook.sources import files
from tillbook.sources.scratch import own_scratch
from tillbook.sources.store import Draft, Store

# Late data is always accepted, so no watermark may evict state. RocksDB keeps that state off-heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_merge_query(
    stream_df: DataFrame,
    store: Store,
    name: str,
    merge_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the writes of ``merge_batch`` as one version per micro-batch.

    Select and filter on ``stream_df`` itself: ``merge_batch`` cannot push anything down to the scan.
    """
    if name in store.latest().progress and not files.exists(
        store.spark, _get_checkpoint_path(store, name)
    ):
        raise TillbookError(
            f"{store.root} has rows from {name} but has lost its checkpoint"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        if batch_id <= draft.progress.get(name, -1):
            # This batch is already committed, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with own_scratch(store.spark):
            merge_batch(draft, batch_df)
        draft.progress[name] = batch_id
        draft.publish()

    return start(stream_df, store, name, commit_batch, every)


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, which must be idempotent.

    ``every`` is the trigger interval, such as ``"1 minute"``. If set, the query runs until it is
    stopped. Otherwise, it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _state_store_defaults(stream_df.sparkSession):
        return writer.start(checkpointLocation=_get_checkpoint_path(store, name))


def _get_checkpoint_path(store: Store, name: str) -> str:
    return store.locate(f"checkpoints/{name}")


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them on startup."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
