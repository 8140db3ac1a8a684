"""Assign rows to shards using consistent hashing with virtual nodes and bounded loads.

A row goes to the first virtual node clockwise from its key whose shard still has capacity
(Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads", SODA 2018). All rows
on the arc between two nodes share a probe sequence, so assignments are computed from per-arc row
counts and looked up by row number in ring order. Rows are processed only by built-in Spark
functions. The data collected to the driver and sent back scales with the ring, not the input.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, struct, xxhash64
from pyspark.sql.types import LongType

from tillbook.functions.search import array_literal, count_at_most
from tillbook.llm.columns import unwrap_columns, wrap_columns
from tillbook.operators.ranking import with_row_number


class VirtualNode(NamedTuple):
    """One of a shard's positions on the signed 64-bit hash ring."""

    position: int
    replica: int
    shard: int


class _SlotRange(NamedTuple):
    """A range of consecutive row numbers mapped to consecutive slots in one shard."""

    first_number: int
    shard: int
    first_slot: int


def build_ring(num_shards: int, virtual_nodes: int) -> list[VirtualNode]:
    """Return the virtual nodes in clockwise order. Positions do not depend on the shard count."""
    nodes = []
    for shard, replica in itertools.product(range(num_shards), range(virtual_nodes)):
        digest = hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest()
        nodes.append(
            VirtualNode(int.from_bytes(digest, "big", signed=True), replica, shard)
        )
    return sorted(nodes)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Sequence[str] = ("doc_id",),
    tiebreak: Sequence[str] = ("doc_id",),
    virtual_nodes: int = 512,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its contiguous, zero-based ``slot`` in that shard.

    No shard gets more than ``1 + slack`` times its even share of the rows, so without slack shard
    sizes differ by at most one. More slack or more virtual nodes reduce overflow, so fewer rows
    move when a shard is added. Rows with the same ``key`` are co-located unless their shard reaches
    capacity partway through them; ``tiebreak`` orders them and mitigates skew from hot keys.

    Null is a valid key, and text length does not affect the assignment. Duplicate rows each get a
    slot. Empty input produces empty output. Other columns are preserved, but existing ``shard``
    and ``slot`` columns are overwritten.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = build_ring(num_shards, virtual_nodes)
    position = xxhash64(*key)
    insertion_index = count_at_most(
        _long_array_literal([node.position for node in ring]), len(ring), position
    )
    hashed = df.select(
        wrap_columns(),
        (insertion_index % len(ring)).alias("arc"),
        position.alias("position"),
        struct(*tiebreak).alias("tiebreak"),
    )
    numbered = with_row_number(
        hashed, ["arc", "position", "tiebreak"], "number", start=0
    )
    arc_counts = dict(numbered.groupBy("arc").count().collect())
    slot_ranges = _allocate_slot_ranges(
        ring, [arc_counts.get(arc, 0) for arc in range(len(ring))], num_shards, slack
    )

    range_starts = _long_array_literal([r.first_number for r in slot_ranges])
    with_range_index = numbered.withColumn(
        "run", count_at_most(range_starts, len(slot_ranges), col("number"))
    )
    shard = element_at(_long_array_literal([r.shard for r in slot_ranges]), col("run"))
    slot_offset = element_at(
        _long_array_literal([r.first_slot - r.first_number for r in slot_ranges]),
        col("run"),
    )
    return unwrap_columns(
        with_range_index,
        {"shard": shard.cast("int"), "slot": col("number") + slot_offset},
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _allocate_slot_ranges(
    ring: list[VirtualNode], arc_counts: list[int], num_shards: int, slack: float
) -> list[_SlotRange]:
    """Allocate slots per arc, where the arc ending at node ``i`` has ``arc_counts[i]`` rows.

    Arcs are processed in replica order, so that all shards fill at the same rate and only the last
    few arcs overflow.
    """
    base_size, remainder = divmod(sum(arc_counts), num_shards)
    capacities = [
        math.ceil((1 + slack) * (base_size + (shard < remainder)))
        for shard in range(num_shards)
    ]
    loads = [0] * num_shards
    arc_offsets = list(itertools.accumulate(arc_counts, initial=0))
    slot_ranges = []
    for arc in sorted(
        range(len(ring)), key=lambda arc: (ring[arc].replica, ring[arc].shard)
    ):
        row_number, node_index = arc_offsets[arc], arc
        while row_number < arc_offsets[arc + 1]:
            shard = ring[node_index].shard
            if num_assigned := min(
                arc_offsets[arc + 1] - row_number, capacities[shard] - loads[shard]
            ):
                slot_ranges.append(_SlotRange(row_number, shard, loads[shard]))
                loads[shard] += num_assigned
                row_number += num_assigned
            node_index = (node_index + 1) % len(ring)
    return sorted(slot_ranges)


def _long_array_literal(values: list[int]) -> Column:
    return array_literal(json.dumps(values), LongType())
