"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Let ``N(g)`` be the number of open sequences with a gap (remaining capacity) of ``g`` tokens. Each
chunk is placed to minimize the sum of ``N(g) ** 2`` (Csirik et al., "On the sum-of-squares
algorithm for bin packing", JACM 2006). This keeps gaps of every size available, so later chunks can
fit exactly. A new sequence is opened only when a chunk does not fit in any open sequence.

Chunks are hashed into groups, and each group is packed independently, longest chunk first.
The algorithm is online, so a task streams its groups and keeps only their gaps in memory.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    floor,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillbook.llm.columns import bind_once, unwrap_columns, wrap_columns
from tillbook.llm.runtime import prepare_workers
from tillbook.llm.tokens import ID_TYPE, tokenize

# Groups of this size contain enough short chunks to fill nearly every gap.
DOCUMENTS_PER_GROUP = 10_000

# Low bits of a sequence id that store the sequence number. The high bits store the group.
_SEQUENCE_BITS = 36


class SumOfSquaresPacker:
    """Online bin packer that tracks one group's open sequences, indexed by gap size."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._with_gap: dict[int, list[int]] = defaultdict(list)
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence number and the chunk's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must hold 1 to {self._capacity} tokens, not {length}"
            )
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence, self._started = self._started, self._started + 1
        else:
            sequence = self._with_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._with_gap[gap - length].append(sequence)
            self._counts[gap - length] += 1
        return sequence, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the gap to fill, or the capacity for a new sequence. Break ties by tightest fit."""
        counts = self._counts
        residuals = counts[length:].nonzero()[0]
        if not len(residuals):
            return self._capacity
        # (n + 1) ** 2 - n ** 2 is 2n + 1, and a sequence that becomes full is no longer counted.
        deltas = (2 * counts[residuals] + 1) * (residuals > 0) - (
            2 * counts[residuals + length] - 1
        )
        return int(residuals[deltas.argmin()]) + length


def split_into_chunks(tokenized_df: DataFrame, capacity: int) -> DataFrame:
    """Return one row per chunk, with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split. Every chunk after the first is full.
    """

    def build_chunks(ids: Column) -> Column:
        last_token_index = (octet_length(ids) / ID_TYPE.itemsize).cast("long") - 1

        def build_chunk(chunk_index: Column) -> Column:
            end = last_token_index % capacity + 1 + chunk_index * capacity
            start = greatest(end - capacity, lit(0))
            token_ids = substr(
                ids, start * ID_TYPE.itemsize + 1, (end - start) * ID_TYPE.itemsize
            )
            return struct(
                chunk_index.cast("int").alias("piece"),
                start.alias("start"),
                (end - start).alias("length"),
                token_ids.alias("ids"),
            )

        return transform(
            F.sequence(lit(0), floor(last_token_index / capacity)), build_chunk
        )

    return tokenized_df.select("doc_id", inline(bind_once(col("ids"), build_chunks)))


def estimate_group_count(docs: DataFrame) -> int:
    """Estimate the number of packing groups from the document count."""
    return max(math.ceil(docs.count() / DOCUMENTS_PER_GROUP), 1)


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int,
    groups: int,
    key: Sequence[str] = ("doc_id", "piece", "ids"),
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``. Chunks are contiguous from offset 0.

    ``length`` must be between 1 and ``capacity``. A hash of ``key`` assigns the group and breaks
    ties, so the result is deterministic regardless of input partitioning or task retries.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = packer = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    packer = SumOfSquaresPacker(capacity)
                sequence, offset = packer.place(length or 0)
                sequence_ids.append(group << _SEQUENCE_BITS | sequence)
                offsets.append(offset)
            columns = [
                batch["row"],
                pa.array(sequence_ids, "int64"),
                pa.array(offsets, "int64"),
            ]
            yield pa.record_batch(columns, names=["row", "sequence_id", "offset"])

    prepare_workers(chunks_df.sparkSession)
    key_hash = xxhash64(*key)
    group = pmod(key_hash, groups).cast("int").alias("group")
    hashed_df = chunks_df.select(
        wrap_columns(), "length", key_hash.alias("draw"), group
    )
    # Assign groups to partitions round-robin; hash partitioning would distribute them unevenly.
    num_partitions = min(
        groups, int(chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned_df = hashed_df.repartitionById(num_partitions, "group")
    sorted_df = partitioned_df.sortWithinPartitions("group", desc("length"), "draw")
    position_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    packed_df = sorted_df.mapInArrow(
        pack_partition, StructType([hashed_df.schema["row"], *position_fields])
    )
    return unwrap_columns(
        packed_df, {field.name: col(field.name) for field in position_fields}
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize, chunk and pack documents into one row per chunk, with ``sequence_id`` and ``offset``.

    The output also has ``ids_crc32`` and the columns from :func:`split_into_chunks`. If ``keep_ids``
    is false, only the packing plan is returned and the token ids are not shuffled.

    Null or empty text yields one chunk containing ``end_id``, and long text is never truncated.
    Rows with null or duplicate ids are packed normally, each at its own position.
    Empty input returns an empty result. Other input columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    chunks_df = split_into_chunks(
        tokenize(docs.select("doc_id", "text"), tokenizer_file, end_id), capacity
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", crc32("ids"))
    key = ["doc_id", "piece", "ids_crc32"]
    projected_df = checksummed_df if keep_ids else checksummed_df.drop("ids")
    return pack_chunks(projected_df, capacity, estimate_group_count(docs), key)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return grouped_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
