"""Distributed ranking matches a local sort without sending a whole table or hot key to one task."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from tests.support import (
    get_final_plan,
    create_df,
    in_order,
    collect_sorted_rows,
    settings,
)
from tillbook.operators.ranking import (
    rank_totals,
    top_ranks,
    top_k_rows,
    with_rank,
    with_row_number,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SCHEMA = "id bigint, buyer string, amount decimal(20,2)"


@pytest.fixture(scope="module")
def rows():
    """Rows where a third of amounts tie, many are null and some differ beyond double precision."""
    rng = random.Random(1)

    def generate_amount():
        typical = Decimal(rng.randrange(-500, 2000)) / 100
        large = Decimal(10**19 + rng.randrange(50)) / 100
        return rng.choice(
            [Decimal("9.99"), Decimal("9.99"), None, large, typical, typical]
        )

    return [
        (n, rng.choice([None, "hot", f"b{n % 900}"]), generate_amount())
        for n in range(3000)
    ]


def sort_desc_nulls_last(amounts):
    return sorted(amounts, key=lambda amount: (amount is None, -(amount or 0)))


@pytest.mark.parametrize("dense", [False, True])
def test_rank_equals_first_position_in_sort_order(spark, rows, dense):
    amounts = [amount for _, _, amount in rows]
    sorted_amounts = sort_desc_nulls_last(set(amounts) if dense else amounts)
    ranked = with_rank(create_df(spark, rows, SCHEMA), "amount", "rank", dense)
    assert collect_sorted_rows(ranked) == in_order(
        (*row, sorted_amounts.index(row[2]) + 1) for row in rows
    )


def test_rank_totals_spreads_hot_key_across_partitions(spark, rows):
    sorted_amounts = sort_desc_nulls_last(amount for _, _, amount in rows)
    with settings(spark, NO_COALESCE_CONF):
        ranked = rank_totals(create_df(spark, rows, SCHEMA), "amount", "rank")
        partition_stats = (
            ranked.groupBy(spark_partition_id())
            .agg(count("*"), F.max("rank"))
            .collect()
        )
        assert "SinglePartition" not in get_final_plan(ranked)
    assert collect_sorted_rows(ranked) == in_order(
        (*row, sorted_amounts.index(row[2]) + 1) for row in rows
    )
    assert max(row_count for _, row_count, _ in partition_stats) < len(rows) / 4


@pytest.mark.parametrize("rank", [with_rank, rank_totals])
def test_rank_by_string_column(spark, rank):
    names = create_df(
        spark, [('a"b',), ("\\",), (None,), ("é",), ("é",)], "name string"
    )
    assert collect_sorted_rows(rank(names, "name", "rank")) == in_order(
        [("é", 1), ("é", 1), ('a"b', 3), ("\\", 4), (None, 5)]
    )


@pytest.mark.parametrize("rank", [with_rank, rank_totals])
@pytest.mark.parametrize("amount", [None, Decimal(1)])
def test_rank_is_one_when_all_rows_tie(spark, rank, amount):
    tied = create_df(spark, [(row_id, None, amount) for row_id in range(5)], SCHEMA)
    assert {row.rank for row in rank(tied, "amount", "rank").collect()} == {1}


def test_row_numbers_follow_sort_order_across_partitions(spark, rows):
    expected = sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
    with settings(spark, NO_COALESCE_CONF):
        shuffled = create_df(spark, rows, SCHEMA).repartition(5)
        numbered = with_row_number(
            shuffled, [desc("amount"), "id"], "number", start=2**40
        )
    assert collect_sorted_rows(numbered) == in_order(
        (*row, n) for n, row in enumerate(expected, start=2**40)
    )


def test_top_k_with_ties_keeps_all_tied_rows(spark, rows):
    amounts_by_buyer = {}
    for _, buyer, amount in rows:
        amounts_by_buyer.setdefault(buyer, []).append(amount)
    amounts_by_buyer = {
        buyer: sort_desc_nulls_last(amounts)
        for buyer, amounts in amounts_by_buyer.items()
    }
    ranked = [(*row, amounts_by_buyer[row[1]].index(row[2]) + 1) for row in rows]
    result = top_ranks(create_df(spark, rows, SCHEMA), ["buyer"], "amount", 3, "rank")
    assert collect_sorted_rows(result) == in_order(row for row in ranked if row[3] <= 3)


def test_top_k_rows_applies_partial_limit_before_shuffle(spark, rows):
    result = top_k_rows(
        create_df(spark, rows, SCHEMA), ["buyer"], [desc("amount"), "id"], 3, "number"
    )
    assert "3, Partial" in get_final_plan(result)
