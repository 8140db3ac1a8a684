"""Test shard assignment against a sequential reference for bounded-load consistent hashing."""

import bisect
import itertools
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm import plain
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
)
from tests.support import get_final_plan
from tillbook.llm.sharding import assign_shards, build_ring, write_shards


def assign_shards_sequentially(positions, num_shards, virtual_nodes, slack):
    ring = build_ring(num_shards, virtual_nodes)
    node_positions = [node.position for node in ring]
    base_size, remainder = divmod(len(positions), num_shards)
    capacities = [
        math.ceil((1 + slack) * (base_size + (shard < remainder)))
        for shard in range(num_shards)
    ]
    primary_node = {
        key: bisect.bisect_right(node_positions, position) % len(ring)
        for key, position in positions.items()
    }

    def get_sort_key(key):
        return (
            ring[primary_node[key]].replica,
            ring[primary_node[key]].shard,
            positions[key],
            key,
        )

    loads, assignments = Counter(), {}
    for key in sorted(positions, key=get_sort_key):
        candidates = (
            ring[node % len(ring)].shard for node in itertools.count(primary_node[key])
        )
        shard = next(shard for shard in candidates if loads[shard] < capacities[shard])
        assignments[key] = (shard, loads[shard])
        loads[shard] += 1
    return assignments


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_assignments_match_reference_with_skewed_key(spark, slack):
    df = spark.range(3001).selectExpr("id AS doc_id", "if(id % 3 = 0, 0, id) AS site")
    assigned_df = assign_shards(df, 7, ["site"], virtual_nodes=8, slack=slack)
    rows = assigned_df.withColumn("position", xxhash64("site")).collect()
    expected = assign_shards_sequentially(
        {row.doc_id: row.position for row in rows}, 7, 8, slack
    )
    assert {row.doc_id: (row.shard, row.slot) for row in rows} == expected


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(30_000).toDF("doc_id")
    before, after = (assign_shards(df, num_shards).collect() for num_shards in (24, 25))
    plain.assert_shards_balanced_and_contiguous(before, 24)
    plain.assert_shards_balanced_and_contiguous(after, 25)
    unchanged = {row[:2] for row in before} & {row[:2] for row in after}
    assert len(unchanged) > 0.9 * len(before)


def test_assigns_edge_case_rows_without_python_udf(spark):
    assigned_df = assign_shards(
        create_documents_df(spark, make_edge_case_rows(), clashing=True), 4, ["text"]
    )
    plain.assert_shards_balanced_and_contiguous(assigned_df.collect(), 4)
    assert assigned_df.count() == len(make_edge_case_rows())
    assert_extra_columns_preserved(assigned_df, replaced=["shard", "slot"])
    assert "Python" not in get_final_plan(assigned_df)


def test_fewer_rows_than_shards_and_empty_input(spark):
    assigned_df = assign_shards(create_documents_df(spark, [(1, "a"), (2, "a")]), 24)
    plain.assert_shards_balanced_and_contiguous(assigned_df.collect(), 24)
    assert assign_shards(create_documents_df(spark, []), 24).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    for shard in range(3):
        part_files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(30))
