"""Small test cases with expected results calculated by hand, independently of any SQL."""

from datetime import date
from decimal import Decimal

from tests.support import create_df, collect_sorted_rows, write_data_folder
from tillbook.cli import main
from tillbook.jobs import analysis_tables, declared
from tillbook.plans import baskets, customers, ledger, shop
from tillbook.queries.changes import load_waiting_rows
from tillbook.queries.sales import monthly_sales_trend

CENT = Decimal("0.01")


def create_sales_df(spark, columns, *rows):
    return create_df(
        spark, [dict(zip(columns.split(), row)) for row in rows], "sales_raw"
    )


def test_item_values_are_summed_exactly_and_half_cents_round_away_from_zero(spark):
    totals = {1: CENT, 2: -CENT, 3: 3 * CENT, 4: CENT, 5: CENT}
    orders = [(key, None, None, "Delivered", total) for key, total in totals.items()]
    # Each item is worth half a cent; one is a return, and one has a null quantity.
    quantities = [(1, 1), (2, -1), (3, 1), (3, 1), (3, 1), (4, 1), (4, None)]
    items = [
        (item_id, key, key, qty, CENT, Decimal(50))
        for item_id, (key, qty) in enumerate(quantities)
    ]
    orders = create_df(spark, orders, "shop_orders")
    items = create_df(spark, items, "shop_order_items")
    assert collect_sorted_rows(shop.reconcile_order_totals(orders, items)) == [
        (1, CENT, 1, CENT, "match"),
        (2, -CENT, 1, -CENT, "match"),
        (3, 3 * CENT, 3, 2 * CENT, "mismatch"),
        (4, CENT, 2, None, "unknown"),
        (5, CENT, 0, None, "no_items"),
    ]

    prices = {1: "999.99", 2: "3000.01", 3: "1000", 4: "3000"}
    products = [(key, None, "Toys", Decimal(price)) for key, price in prices.items()]
    revenue_df = shop.revenue_by_category_tier(
        orders, items, create_df(spark, products, "shop_products")
    )
    assert collect_sorted_rows(revenue_df) == [
        ("Toys", "Budget", 1, 1, CENT),
        ("Toys", "Mid-Range", 2, 4, 2 * CENT),
        ("Toys", "Premium", 1, -1, -CENT),
    ]


def test_monthly_trend_change_is_null_when_comparison_month_is_missing(spark, tmp_path):
    sales = {
        "12/31/2015": 10,
        "1-1-2016": 4,
        "3/1/2016": 7,
        "12/1/2016": 25,
        "2/30/2016": 99,
    }
    rows = [
        {"order_date": day, "sales": Decimal(amount)} for day, amount in sales.items()
    ]
    data_dir = write_data_folder(
        tmp_path, sales_raw=[*rows, {"order_date": "1/5/2017"}]
    )
    assert collect_sorted_rows(monthly_sales_trend(spark, data_dir)) == [
        (2015, 12, 10, None, None),
        (2016, 1, 4, -6, None),
        (2016, 3, 7, None, None),
        (2016, 12, 25, None, 15),
        (2017, 1, None, None, None),
    ]


def test_groups_names_by_case_and_accent_insensitive_collation(spark):
    names = [
        "José",
        "JOSE",
        "Jose\u0301",
        "Jose ",
        "Strauß",
        "STRAUSS",
        "Søren",
        "Soren",
        "",
        None,
    ]
    rows = [{"customer_name": name, "sales": Decimal(1)} for name in names]
    orders_df = create_df(spark, rows, "ledger_orders")
    assert collect_sorted_rows(customers.sales_by_normalized_name(orders_df)) == [
        ("", 1, 1, 1),
        ("JOSE", 3, 3, 3),
        ("Jose ", 1, 1, 1),
        ("STRAUSS", 2, 2, 2),
        ("Soren", 2, 2, 2),
        (None, 0, 1, 1),
    ]


def test_normalization_loss_counts_each_dropped_line_once_under_its_own_customer(spark):
    rows = [
        (2, "A", "Bo", 5),
        (2, "A", "Bo", 5),
        (1, "A", "Ana", 3),
        (3, None, "Ana", 8),
    ]
    rows = [(*row[:3], Decimal(row[3])) for row in rows]
    loss_df = ledger.normalization_loss(
        create_sales_df(spark, "row_id order_id customer_name sales", *rows)
    )
    assert collect_sorted_rows(loss_df) == [("Ana", 1, 1, 3, 8), ("Bo", 0, 1, 0, 5)]


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    small_baskets_df = spark.sql(
        "VALUES (1L, 1L), (1, 2), (1, 2), (2, 1), (2, 2), (2, -1), (3, 1)"
    )
    large_basket_df = spark.range(100_000).selectExpr("0L", "id")
    single_item_baskets_df = spark.range(3, 100_000).selectExpr("id + 1", "id")
    items_df = (
        small_baskets_df.union(large_basket_df)
        .union(single_item_baskets_df)
        .toDF("order_id", "product_id")
    )
    lift = 3 * 100_001 / (4 * 3)
    assert collect_sorted_rows(baskets.products_bought_together(items_df)) == [
        (1, 2, 3, 4, 3, 0.75, 1.0, lift)
    ]


def test_clean_sales_reconciles_duplicate_incomplete_and_written_lines(spark, store):
    staged_df = create_sales_df(
        spark,
        "row_id customer_name order_id order_date sales profit",
        *[(1, "ana", "A", " 1/2/2016 ", CENT, CENT)] * 3,
        (2, " Ána", "A", "1/2/2016", CENT, CENT),
        (3, "Ána ", "B", "1/2/2016", CENT, CENT),
        (4, "ana", " ", "soon", CENT, CENT),
    )
    version = analysis_tables.clean_sales(staged_df, store)
    cleaned_df = version.read("clean_sales").select(
        "row_id", "customer_name", "order_date"
    )
    assert collect_sorted_rows(cleaned_df) == [
        (row_id, "Ána", date(2016, 1, 2)) for row_id in (1, 2, 3)
    ]
    incomplete_df = version.read("incomplete_lines").select("row_id", "lacks")
    assert collect_sorted_rows(incomplete_df) == [(4, ["order_id", "order_date"])]
    assert list(version.progress["clean_sales"].values()) == [6, 2, 1, 3]


def test_sales_fact_skips_existing_lines_and_assigns_customer_ids_in_arrival_order(
    spark, store
):
    staged_df = create_sales_df(
        spark, "row_id customer_name", (1, "Zoe"), (2, None), (3, "Zoe"), (4, "Ana")
    )
    for batch_df in (staged_df.where("row_id < 3"), staged_df):
        version = analysis_tables.append_sales_fact(batch_df, store)
    fact_df = version.read("sales_fact").select("row_id", "customer_id")
    assert collect_sorted_rows(fact_df) == [(1, 1), (2, 2), (3, 1), (4, 3)]


def test_lines_exceeding_length_limits_are_excluded_from_key_resolution(spark, store):
    long_text = "x" * 256
    rows = [
        (1, "A", long_text, "P", long_text),
        (2, "A", "Ana", "P", "Lamp"),
        (3, None, "Ana", "Q", "Pen"),
    ]
    rows.append((4, "A", "Ana", "Q", None))
    staged_df = create_sales_df(
        spark, "row_id order_id customer_name product_id product_name", *rows
    )
    version = declared.load_declared_tables(staged_df, store, "declared")
    assert collect_sorted_rows(version.read("line_outcomes")) == [
        (1, "too_long", "too_long", "too_long"),
        (2, "stored", "stored", "stored"),
        (3, "duplicate", "conflict", "null_key"),
        (4, "duplicate", "conflict", "duplicate"),
    ]
    rejected_df = version.read("refused_lines").where("table_name = 'products'")
    assert collect_sorted_rows(
        rejected_df.select("row_id", "column_name", "rule", "product_name")
    ) == [
        (1, "product_name", "too_long", long_text),
        (3, "product_id", "conflict", "Pen"),
        (4, "product_id", "conflict", None),
    ]
    assert collect_sorted_rows(spark.table("declared.products")) == [
        ("P", "Lamp", None, None)
    ]


def test_order_batches_can_reference_customers_and_products_from_the_same_load(
    spark, tmp_path, store
):
    # The email addresses are synthetic test data.
    data_dir = write_data_folder(
        tmp_path,
        shop_products=[{"product_id": key, "stock_qty": 3} for key in (7, 8)],
        incoming_customers=[(1, 5, None, None, "a@example.test"), (2, 6)],
        incoming_products=[(3, 9, "Lamp", None, CENT)],
        incoming_orders=[(1, 10, 5), (2, 11, 6)],
        incoming_order_items=[(1, 20, 10, 9, 1), (1, 21, 10, 7, 5), (2, 22, 11, 8, 1)],
    )
    assert main(["load-shop", data_dir, data_dir, store.root]) == 0
    assert collect_sorted_rows(load_waiting_rows(spark, data_dir, store.root)) == [
        ("customers", 5, "inserted", 1, None),
        ("order_items", 20, "inserted", 1, None),
        ("order_items", 21, "inserted", 1, None),
        ("orders", 10, "inserted", 1, None),
        ("products", 7, "updated", None, -2),
        ("products", 9, "inserted", 3, None),
    ]
    assert store.latest().number == 2
