"""Tests for sketch error bounds and model fit quality."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import create_df, in_order, collect_sorted_rows, read_table_rows
from tillbook.models import loss_risk
from tillbook.models.margins import fit_discount_margins
from tillbook.models.segments import segment_customers
from tillbook.operators import sketches
from tillbook.queries import estimates
from tillbook.sources.tables import read_table


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def read_dated_lines(data_dir):
    """Deduplicate sales lines by ``row_id`` and yield those with a valid order date, parsed as ``day``."""
    for line in {
        line["row_id"]: line for line in read_table_rows(data_dir, "sales_raw")
    }.values():
        match = re.fullmatch(
            r"(\d\d?)([/-])(\d\d?)\2(\d{4})", line["order_date"] or "", re.ASCII
        )
        if match:
            try:
                yield {**line, "day": date(int(match[4]), int(match[1]), int(match[3]))}
            except ValueError:
                continue


def test_distinct_counts(spark, data_dir):
    groups = group_rows(read_table_rows(data_dir, "sales_raw"), "region", "category")
    result = estimates.approx_distinct_customers(spark, data_dir).collect()
    assert in_order(row[:3] for row in result) == in_order(
        (*k, len(v)) for k, v in groups.items()
    )
    for row in result:
        for estimate, column in zip(row[3:], ["customer_name", "order_id"]):
            exact_count = len({line[column] for line in groups[row[:2]]} - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_sketches_over_capacity_merge_across_task_groups(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_LANE", 3)
    case_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 190 = 1 THEN 'edge' WHEN id % 97 = 1 THEN ''"
    values_df = spark.range(400_000).selectExpr(
        f"{case_expr} ELSE string(id) END AS value"
    )
    exact_counts = dict(values_df.groupBy("value").count().where("count > 1").collect())
    estimated_counts = dict(
        sketches.find_frequent_values(values_df, "value", 0.005).drop("total").collect()
    )
    assert {"hot", ""} <= estimated_counts.keys() <= exact_counts.keys()
    assert all(
        abs(estimate - exact_counts[value]) <= 200
        for value, estimate in estimated_counts.items()
    )

    [(_, estimate)] = sketches.estimate_distinct_counts(
        values_df, [], ["value"]
    ).collect()
    assert estimate == pytest.approx(values_df.distinct().count(), rel=0.03)

    [(_, count, median)] = sketches.estimate_quantiles(
        spark.range(400_000), [], "id", [50], "at"
    ).collect()
    assert count == 400_000 and median == pytest.approx(200_000, abs=400)


def test_frequent_products(spark, data_dir):
    counts = Counter(
        line["product_id"] for line in read_table_rows(data_dir, "sales_raw")
    )
    del counts[None]
    total = counts.total()
    result = estimates.approx_frequent_products(spark, data_dir).collect()
    assert {key for key, n in counts.items() if n > 0.005 * total} <= {
        row[0] for row in result
    }
    for product_id, estimate, total_lines in result:
        assert total_lines == total
        assert (
            counts[product_id] >= 0.0025 * total >= abs(estimate - counts[product_id])
        )


def test_quantiles(spark, data_dir):
    lines_with_sales = [
        line
        for line in read_table_rows(data_dir, "sales_raw")
        if line["sales"] is not None
    ]
    lines_by_category = group_rows(lines_with_sales, "category")
    sales = {
        key: sorted(line["sales"] for line in group)
        for (key,), group in lines_by_category.items()
    }
    result = estimates.approx_sales_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in result}) == len(result) == 5 * len(sales)
    for category, pct, n, value in result:
        min_rank = bisect_left(sales[category], value) + 1
        max_rank = bisect_right(sales[category], value)
        tolerance = 0.001 * n + 1
        assert n == len(sales[category]) and min_rank <= max_rank
        assert min_rank - tolerance <= pct * n / 100 <= max_rank + tolerance


def test_approximate_ranks(spark, data_dir):
    orders = read_table_rows(data_dir, "ledger_orders")
    negated_sales = sorted(
        -order["sales"] for order in orders if order["sales"] is not None
    )
    result = estimates.approx_order_rank(spark, data_dir).collect()
    tolerance = 0.004 * len(negated_sales) + 1
    assert len(result) == len(negated_sales)
    for _, sales, rank in result:
        assert 1 <= rank <= len(negated_sales)
        min_rank = bisect_left(negated_sales, -sales) + 1
        max_rank = bisect_right(negated_sales, -sales)
        assert min_rank - tolerance <= rank <= max_rank + tolerance
    ranks = [rank for _, rank in sorted({(-sales, rank) for _, sales, rank in result})]
    assert ranks == sorted(ranks) and len(ranks) == len(set(negated_sales))


def test_margin_regression_with_negative_zero_and_undefined_slopes(spark):
    points = {
        "falling": [("0.0", "4"), ("0.1", "2"), ("0.3", "-2")],
        "flat": [
            (discount, profit)
            for discount in ("0.1", "0.2", "0.7")
            for profit in ("1", "7")
        ],
        "single": [("0.1", "1"), ("0.1", "2"), ("0.1", "4")],
    }
    rows = [
        (name, *map(Decimal, point))
        for name, group in points.items()
        for point in group
    ]
    sales_rows = [(row_id, Decimal(10), *row) for row_id, row in enumerate(rows)]
    schema = "row_id int, sales decimal, sub_category string, discount decimal(4,2), profit decimal"
    negative_fit, flat_fit, undefined_fit = collect_sorted_rows(
        fit_discount_margins(create_df(spark, sales_rows * 2, schema))
    )
    assert negative_fit[1:] == pytest.approx((3, -2, 0.4, 0.2))
    assert flat_fit[1:] == (6, 0, pytest.approx(0.4), None)
    assert undefined_fit[1:] == (3, None, None, None)


def test_forecast_matches_numpy_least_squares(spark, sample_data):
    monthly_sales = defaultdict(float)
    for line in read_dated_lines(sample_data):
        if line["category"] == "Technology" and line["sales"] is not None:
            monthly_sales[line["day"].year, line["day"].month] += float(line["sales"])

    def build_features(year, month):
        return [12 * (year - 2016) + month, *(month == other for other in range(1, 13))]

    coefficients = np.linalg.lstsq(
        [build_features(*month) for month in monthly_sales],
        list(monthly_sales.values()),
    )[0]
    forecast_df = estimates.monthly_sales_forecast(spark, sample_data).where(
        "category = 'Technology'"
    )
    expected = [
        (
            "Technology",
            2019,
            month,
            pytest.approx(coefficients @ build_features(2019, month)),
        )
        for month in range(1, 13)
    ]
    assert collect_sorted_rows(forecast_df) == expected


def test_loss_model_scores_every_holdout_line(spark, data_dir):
    holdout_lines = [
        line for line in read_dated_lines(data_dir) if line["day"].year >= 2018
    ]
    profits = {line["row_id"]: line["profit"] for line in holdout_lines}
    labels = {
        row_id: None if profit is None else profit < 0
        for row_id, profit in profits.items()
    }
    result = estimates.loss_risk_model(spark, data_dir).collect()
    assert (
        len(result) == len(holdout_lines)
        and {row.row_id: row.is_loss for row in result} == labels
    )
    assert all(0 <= row.loss_probability <= 1 for row in result)


def test_loss_model_beats_discount_baseline_without_label_leakage(
    spark, sample_data, store
):
    labeled_lines = [
        line for line in read_dated_lines(sample_data) if line["profit"] is not None
    ]
    train_lines = [line for line in labeled_lines if line["day"].year < 2018]
    holdout_lines = [line for line in labeled_lines if line["day"].year >= 2018]
    groups = {**group_rows(train_lines, "discount"), (None,): train_lines}
    loss_rates = {
        key: np.mean([line["profit"] < 0 for line in group])
        for (key,), group in groups.items()
    }

    def compute_brier_score(predict):
        return np.mean(
            [(predict(line) - (line["profit"] < 0)) ** 2 for line in holdout_lines]
        )

    def train_and_predict(df):
        scores_df = loss_risk.train_and_publish_scores(df, store, 2018).read(
            loss_risk.LOSS_SCORES
        )
        return dict(scores_df.select("row_id", "loss_probability").collect())

    sales_df = read_table(spark, sample_data, "sales_raw")
    predictions = train_and_predict(sales_df)
    model_error = compute_brier_score(lambda line: predictions[line["row_id"]])
    assert model_error < compute_brier_score(lambda line: loss_rates[line["discount"]])
    reported_metrics = store.latest().progress[loss_risk.LOSS_SCORES]
    assert reported_metrics["squared_error"] == pytest.approx(model_error)

    masked_profit = when(~col("order_date").endswith("2018"), col("profit"))
    assert (
        train_and_predict(sales_df.withColumn("profit", masked_profit)) == predictions
    )


def check_segments(rows):
    order_counts, sales, recency_days = np.array([row[1:4] for row in rows], float).T
    features = np.column_stack(
        [np.log1p(order_counts), np.log1p(sales.clip(0)), recency_days]
    )
    features = (features - features.mean(0)) / np.where(
        np.ptp(features, 0) > 0, features.std(0), np.inf
    )
    labels = np.array([row.segment_no for row in rows])
    segments = range(1, min(4, len(np.unique(features, axis=0))) + 1)
    assert set(labels) == set(segments)

    mean_sales = [sales[labels == segment].mean() for segment in segments]
    assert mean_sales == sorted(mean_sales)
    centroids = np.array([features[labels == segment].mean(0) for segment in segments])
    nearest_segments = (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(1) + 1
    )
    assert np.mean(nearest_segments == labels) >= 0.95


def test_segments_are_compact_and_ordered_by_sales(spark, data_dir):
    required_columns = ("customer_name", "order_date", "sales")
    orders = [
        o
        for o in read_table_rows(data_dir, "ledger_orders")
        if None not in map(o.get, required_columns)
    ]
    latest_date = max((order["order_date"] for order in orders), default=None)
    expected = [
        (
            name,
            len(customer_orders),
            sum(order["sales"] for order in customer_orders),
            min((latest_date - order["order_date"]).days for order in customer_orders),
        )
        for (name,), customer_orders in group_rows(orders, "customer_name").items()
    ]
    result = estimates.customer_value_segments(spark, data_dir).collect()
    assert sorted(row[:4] for row in result) == sorted(expected)
    if result:
        check_segments(result)


@pytest.mark.parametrize(
    "amounts", [[5] * 3, [-1, 0, 7] * 4, [1] * 300 + [2, 3, 99999999]]
)
def test_segmentation_with_few_distinct_feature_vectors(spark, amounts):
    rows = [
        (f"Buyer {n}", date(2014, 1, 1), Decimal(amount))
        for n, amount in enumerate(amounts)
    ]
    orders_df = create_df(
        spark, rows, "customer_name string, order_date date, sales decimal(10,2)"
    )
    check_segments(segment_customers(orders_df).collect())
