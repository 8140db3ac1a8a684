"""Test physical plans for predicate pushdown, column pruning and skew handling."""

import re

import pytest
from pyspark.sql.functions import col, negative, when, xxhash64

from tests.support import get_final_plan, collect_sorted_rows, settings
from tillbook.operators.aggregates import (
    count_by,
    group_maxima,
    get_group_max_rows_correlated,
)
from tillbook.operators.constraints import (
    PrimaryKey,
    find_failing_rows,
    find_violations,
)
from tillbook.operators.joins import (
    FEW_ROWS,
    get_broadcastable_keys,
    lookup_join,
    parent_child_join,
    filter_by_keys,
)
from tillbook.operators.key_filter import sparse_lookup_join
from tillbook.operators.ranking import top_ranks
from tillbook.queries import all_queries
from tillbook.sources.scratch import materialize

QUERIES = all_queries()

# Lower the thresholds so Spark plans kilobytes of test data as it would terabytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def get_executed_plan(df):
    return get_final_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("filter_equals", "EqualTo(status,Delivered)"),
        ("filter_greater_than", "GreaterThan(sales,1000.00)"),
        (
            "filter_conjunction",
            "EqualTo(category,Electronics), GreaterThan(unit_price,2000.00)",
        ),
        (
            "filter_year",
            "GreaterThanOrEqual(join_date,2024-01-01), LessThan(join_date,2025-01-01)",
        ),
        ("filter_between_not_equal", "Not(EqualTo(status,Cancelled))"),
        ("filter_text_date", "StringEndsWith(order_date,2016)"),
        ("filter_any_null", "Or(IsNull(sales),IsNull(profit))"),
        ("loss_making_lines", "LessThan(profit,0.00)"),
        ("revenue_by_category_tier", "EqualTo(status,Delivered)"),
    ],
)
def test_filter_is_pushed_down_to_scan(spark, sample_data, name, pushed):
    assert pushed in get_executed_plan(QUERIES[name](spark, sample_data))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("project_columns", ["first_name last_name city"]),
        ("top_customers", ["customer_name sales"]),
        ("monthly_sales_trend", ["order_date sales"]),
        ("sales_profit_summary", ["region category sales profit"]),
        ("shop_summary_report", ["status total_amount", "category unit_price"]),
        (
            "sales_exploration_report",
            ["region category sub_category sales quantity profit", "order_date sales"],
        ),
    ],
)
def test_plan_prunes_columns_and_avoids_extra_scans(spark, sample_data, name, columns):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(QUERIES[name](spark, sample_data)),
    )
    assert [" ".join(re.findall(r"(\w+):", scan)) for scan in scans] == columns


JOINS = {
    **{
        how: lambda parents, df, how=how: parent_child_join(parents, df, "key", how)
        for how in ("inner", "left", "right", "full")
    },
    "lookup": lambda _, df: lookup_join(df, count_by(df, ["key"], "n"), ["key"]),
    "group_maxima": lambda _, df: group_maxima(df, "key", "amount"),
    "correlated": lambda _, df: get_group_max_rows_correlated(df, "key", "amount"),
    "top_ranks": lambda _, df: top_ranks(df, ["key"], "amount", 3, "rank"),
}


@pytest.mark.parametrize(
    "join, partitions", [*((join, 64) for join in JOINS), ("inner", 2500)]
)
def test_join_splits_skewed_partition(spark, join, partitions):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(30_000, numPartitions=8).select(
        key.alias("key"), (key % 7).alias("amount"), xxhash64("id").alias("payload")
    )
    # The double negation stops Spark from detecting that the range is already partitioned by id.
    parents = spark.range(40_000).select(negative(-col("id")).alias("key"))
    with settings(
        spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": partitions}
    ):
        assert "skew=true" in get_executed_plan(JOINS[join](parents, skewed_df))


def test_only_small_key_sets_are_broadcast_to_filter_large_table(spark):
    assert get_broadcastable_keys(spark.range(FEW_ROWS + 1), ["id"]) is None
    with settings(spark, LARGE_TABLE_CONF):
        matched = filter_by_keys(
            spark.range(-5, 5), get_broadcastable_keys(spark.range(FEW_ROWS), ["id"])
        )
        assert "Exchange hashpartitioning" not in get_executed_plan(matched)
    assert matched.count() == 5


def get_shuffle_row_counts(df):
    """Execute the DataFrame and return (column names, rows written) for each shuffle exchange."""
    df.collect()
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            rows_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((list(node.schema().fieldNames()), rows_written))
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else []
    return shuffles


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_sparse_lookup_join_matches_lookup_join(spark, monkeypatch, how):
    monkeypatch.setattr("tillbook.operators.key_filter.WORD_BITS", 1)
    df = spark.range(500).selectExpr("nullif(id, 14) AS key", "id AS payload")
    lookup_df = spark.range(0, 300, 7).selectExpr(
        "nullif(id, 14) AS key", "-id AS value"
    )
    filtered = sparse_lookup_join(df, lookup_df, ["key"], how)
    monkeypatch.setattr("tillbook.operators.key_filter.MAX_KEYS", 10)
    unfiltered = sparse_lookup_join(df, lookup_df, ["key"], how)
    assert (
        collect_sorted_rows(filtered)
        == collect_sorted_rows(unfiltered)
        == collect_sorted_rows(lookup_join(df, lookup_df, ["key"], how))
    )
    assert "bit_or" in get_executed_plan(
        filtered
    ) and "bit_or" not in get_executed_plan(unfiltered)


def test_audit_with_many_violations_shuffles_only_candidate_rows(spark, monkeypatch):
    monkeypatch.setattr("tillbook.operators.constraints.MAX_BROADCAST_BYTES", 0)
    tables = {
        "items": spark.range(20_000).selectExpr(
            "id % 19990 AS item_id", "id AS payload"
        )
    }
    constraints = [PrimaryKey("key", "items", ("item_id",))]
    with settings(spark, LARGE_TABLE_CONF):
        failing_rows = find_failing_rows(
            tables, constraints, materialize(find_violations(tables, constraints))
        )
        assert [
            n
            for columns, n in get_shuffle_row_counts(failing_rows)
            if "payload" in columns
        ] == [20]


def test_top_products_shuffles_items_once(spark, sample_data):
    with settings(spark, LARGE_TABLE_CONF):
        shuffles = get_shuffle_row_counts(
            QUERIES["top_products_per_state"](spark, sample_data)
        )
    assert sum("discount_pct" in columns for columns, _ in shuffles) == 1


def test_unknown_join_type_raises(spark):
    with pytest.raises(ValueError):
        parent_child_join(spark.range(1), spark.range(1), "id", "sideways")
