"""Expected output schema of each query. Callers rely on these columns and types."""

RESULT_TYPES = {
    "file_metadata": (
        "file_id bigint, file_name string, modified_at timestamp_ntz, present boolean, "
        "size_bytes bigint, column_count int, row_count bigint"
    ),
    "infer_csv_schema": (
        "column_name string, n_empty bigint, n_integer bigint, n_decimal bigint, n_other bigint, "
        "max_length int, proposed_type string"
    ),
    "landing_copy": "file_id bigint, file_name string, status string, rows_copied bigint",
    "copy_run_history": (
        "run_no int, write_mode string, outcome string, rows_written bigint, rows_after bigint, "
        "chars_after bigint"
    ),
    "csv_import": (
        "row_id bigint, order_id string, order_date string, customer_name string, segment string, "
        "country string, city string, state string, postal_code string, region string, "
        "product_id string, product_name string, category string, sub_category string, "
        "sales decimal(10,2), quantity int, discount decimal(4,2), profit decimal(10,2)"
    ),
    "csv_to_new_tables": (
        "table_id bigint, column_name string, data_type string, n_rows bigint, n_null bigint, "
        "total double"
    ),
    "reconcile_load": (
        "file_id bigint, rows_read bigint, rows_wrong_width bigint, rows_bad_number bigint, "
        "rows_written bigint, sales_written decimal(20,2)"
    ),
    "csv_to_customer_ranking": "customer_name string, total_sales decimal(20,2), sales_rank bigint",
    "build_customer_dim": (
        "customer_id bigint, customer_name string, segment string, country string, city string, "
        "state string, postal_code string"
    ),
    "extend_customer_dim": (
        "customer_id bigint, customer_name string, segment string, country string, city string, "
        "state string, postal_code string, is_new boolean"
    ),
    "build_product_dim": (
        "product_id string, product_name string, category string, sub_category string, "
        "accepted boolean"
    ),
    "load_orders_ignore": (
        "order_id string, order_date date, customer_name string, product_id string, "
        "sales decimal(10,2), quantity int, profit decimal(10,2), is_new boolean"
    ),
    "normalize_sales": (
        "table_name string, rows_read bigint, rows_written bigint, rows_refused bigint, "
        "total_sales decimal(20,2)"
    ),
    "load_declared_tables": (
        "row_id bigint, customer_outcome string, product_outcome string, order_outcome string"
    ),
    "build_sales_fact": (
        "row_id bigint, order_id string, order_date date, customer_id bigint, region string, "
        "product_id string, sales decimal(10,2), quantity int, discount decimal(4,2), "
        "profit decimal(10,2)"
    ),
    "clean_sales": (
        "row_id bigint, order_id string, order_date date, customer_name string, segment string, "
        "country string, city string, state string, postal_code string, region string, "
        "product_id string, product_name string, category string, sub_category string, "
        "sales decimal(10,2), quantity int, discount decimal(4,2), profit decimal(10,2)"
    ),
    "normalization_loss": (
        "customer_name string, kept_lines bigint, dropped_lines bigint, kept_sales decimal(20,2), "
        "dropped_sales decimal(20,2)"
    ),
    "product_identity_groups": "product_id string, group_id string, group_size bigint",
    "check_primary_key": "table_name string, key_value bigint, n_rows bigint",
    "check_unique": "email string, n_rows bigint",
    "check_foreign_key": "check_name string, key_value bigint, n_rows bigint",
    "check_text_lengths": "column_name string, text_value string, text_length int, n_rows bigint",
    "duplicate_keys": "order_id string, duplicate_count bigint",
    "shop_integrity_audit": (
        "check_name string, rows_checked bigint, rows_failed bigint, passed boolean"
    ),
    "insert_customers_validated": (
        "request_id bigint, customer_id bigint, email string, outcome string"
    ),
    "insert_products_validated": (
        "product_id bigint, product_name string, category string, unit_price decimal(10,2), "
        "stock_qty int, is_new boolean"
    ),
    "update_stock": (
        "product_id bigint, product_name string, category string, unit_price decimal(10,2), "
        "stock_qty bigint"
    ),
    "reject_order_batch": "batch_id bigint, check_name string, n_rows bigint",
    "apply_order_batch": (
        "batch_id bigint, committed boolean, orders_added bigint, items_added bigint, "
        "units_taken bigint"
    ),
    "resume_order_batch": (
        "product_id bigint, stock_qty bigint, items_added bigint, orders_touched bigint"
    ),
    "load_waiting_rows": (
        "table_name string, key_value bigint, change_type string, source_id bigint, "
        "stock_qty bigint"
    ),
    "write_date_clustered": (
        "order_id bigint, customer_id bigint, order_date date, status string, "
        "total_amount decimal(10,2)"
    ),
    "scan_table": (
        "customer_id bigint, first_name string, last_name string, email string, city string, "
        "state string, join_date date"
    ),
    "project_columns": "first_name string, last_name string, city string",
    "preview_rows": (
        "row_id bigint, order_id string, order_date string, customer_name string, segment string, "
        "country string, city string, state string, postal_code string, region string, "
        "product_id string, product_name string, category string, sub_category string, "
        "sales decimal(10,2), quantity int, discount decimal(4,2), profit decimal(10,2)"
    ),
    "filter_equals": (
        "order_id bigint, customer_id bigint, order_date date, status string, "
        "total_amount decimal(10,2)"
    ),
    "filter_greater_than": (
        "row_id bigint, order_id string, order_date string, customer_name string, segment string, "
        "country string, city string, state string, postal_code string, region string, "
        "product_id string, product_name string, category string, sub_category string, "
        "sales decimal(10,2), quantity int, discount decimal(4,2), profit decimal(10,2)"
    ),
    "filter_conjunction": (
        "product_id bigint, product_name string, category string, unit_price decimal(10,2), "
        "stock_qty int"
    ),
    "filter_year": (
        "customer_id bigint, first_name string, last_name string, email string, city string, "
        "state string, join_date date"
    ),
    "filter_year_and_state": (
        "customer_id bigint, first_name string, last_name string, email string, city string, "
        "state string, join_date date"
    ),
    "filter_between_not_equal": (
        "order_id bigint, customer_id bigint, order_date date, status string, "
        "total_amount decimal(10,2)"
    ),
    "filter_text_date": (
        "row_id bigint, order_id string, order_date string, customer_name string, segment string, "
        "country string, city string, state string, postal_code string, region string, "
        "product_id string, product_name string, category string, sub_category string, "
        "sales decimal(10,2), quantity int, discount decimal(4,2), profit decimal(10,2)"
    ),
    "filter_any_null": (
        "row_id bigint, order_id string, order_date string, customer_name string, segment string, "
        "country string, city string, state string, postal_code string, region string, "
        "product_id string, product_name string, category string, sub_category string, "
        "sales decimal(10,2), quantity int, discount decimal(4,2), profit decimal(10,2)"
    ),
    "loss_making_lines": (
        "row_id bigint, order_id string, order_date string, customer_name string, segment string, "
        "country string, city string, state string, postal_code string, region string, "
        "product_id string, product_name string, category string, sub_category string, "
        "sales decimal(10,2), quantity int, discount decimal(4,2), profit decimal(10,2)"
    ),
    "profile_columns": (
        "column_name string, column_position int, data_type string, null_count bigint, "
        "total_rows bigint"
    ),
    "parse_date": "row_id bigint, order_date string, parsed_date date, order_month int",
    "products_by_sales": "product_name string, total_sales decimal(20,2)",
    "monthly_sales_trend": (
        "order_year int, order_month int, monthly_sales decimal(20,2), month_change decimal(20,2), "
        "year_change decimal(20,2)"
    ),
    "sales_profit_summary": (
        "breakdown string, label string, n_lines bigint, total_sales decimal(20,2), "
        "total_profit decimal(20,2)"
    ),
    "discount_profit_impact": (
        "discount decimal(4,2), n_lines bigint, total_sales decimal(20,2), "
        "total_profit decimal(20,2), loss_lines bigint"
    ),
    "sales_exploration_report": "section string, label string, figure double",
    "above_average_orders": (
        "order_id string, order_date date, customer_name string, product_id string, "
        "sales decimal(10,2), quantity int, profit decimal(10,2)"
    ),
    "group_max_orders": (
        "order_id string, order_date date, customer_name string, product_id string, "
        "sales decimal(10,2), quantity int, profit decimal(10,2)"
    ),
    "row_number_global": (
        "order_id string, customer_name string, sales decimal(10,2), row_num bigint"
    ),
    "rank_global": "order_id string, customer_name string, sales decimal(10,2), sales_rank bigint",
    "dense_rank_global": (
        "order_id string, customer_name string, sales decimal(10,2), sales_dense_rank bigint"
    ),
    "top_row_per_group": "order_id string, customer_name string, sales decimal(10,2), rn bigint",
    "top_ranks_per_group": "order_id string, customer_name string, sales decimal(10,2), rnk bigint",
    "rank_customers": "customer_name string, total_sales decimal(20,2), sales_rank bigint",
    "rank_customers_joined": "customer_name string, total_sales decimal(20,2), sales_rank bigint",
    "top_customers": "customer_name string, total_purchase decimal(20,2)",
    "bottom_customers": "customer_name string, total_sales decimal(20,2)",
    "customer_insights_report": (
        "customer_name string, total_sales decimal(20,2), total_orders bigint, is_top boolean, "
        "is_bottom boolean, is_single_order boolean, is_above_average boolean"
    ),
    "customer_sales_folded": (
        "customer_name string, n_spellings bigint, total_orders bigint, total_sales decimal(20,2)"
    ),
    "customer_cohort_retention": (
        "cohort_month date, months_since int, cohort_size bigint, active_customers bigint, "
        "retention double, total_orders bigint, total_sales decimal(20,2)"
    ),
    "join_inner": (
        "order_id bigint, order_date date, first_name string, last_name string, "
        "total_amount decimal(10,2)"
    ),
    "join_left": (
        "customer_id bigint, first_name string, last_name string, order_id bigint, "
        "order_date date, status string, total_amount decimal(10,2)"
    ),
    "join_right": (
        "customer_id bigint, first_name string, last_name string, order_id bigint, status string"
    ),
    "join_full_outer": (
        "customer_id bigint, first_name string, last_name string, order_id bigint, status string"
    ),
    "union_outer_joins": (
        "customer_id bigint, first_name string, last_name string, order_id bigint, status string"
    ),
    "join_three_way": (
        "order_id bigint, product_name string, quantity int, unit_price decimal(10,2), "
        "discount_pct decimal(5,2)"
    ),
    "price_tier": "product_name string, unit_price decimal(10,2), price_tier string",
    "shop_summary_report": "section string, label string, figure double",
    "order_total_reconciliation": (
        "order_id bigint, total_amount decimal(10,2), n_items bigint, items_total decimal(38,2), "
        "verdict string"
    ),
    "revenue_by_category_tier": (
        "category string, price_tier string, n_orders bigint, units bigint, revenue decimal(38,2)"
    ),
    "top_products_per_state": (
        "state string, product_id bigint, product_name string, revenue decimal(38,2), "
        "revenue_rank bigint"
    ),
    "shop_customer_value": (
        "customer_id bigint, total_orders bigint, first_order_date date, last_order_date date, "
        "delivered_revenue decimal(20,2), revenue_rank bigint"
    ),
    "products_bought_together": (
        "product_a bigint, product_b bigint, orders_both bigint, orders_a bigint, orders_b bigint, "
        "confidence_a_to_b double, confidence_b_to_a double, lift double"
    ),
    "stream_csv_import": (
        "file_id bigint, row_id bigint, order_id string, order_date string, customer_name string, "
        "segment string, country string, city string, state string, postal_code string, "
        "region string, product_id string, product_name string, category string, "
        "sub_category string, sales decimal(10,2), quantity int, discount decimal(4,2), "
        "profit decimal(10,2)"
    ),
    "stream_orders_ignore": (
        "order_id string, order_date date, customer_name string, product_id string, "
        "sales decimal(10,2), quantity int, profit decimal(10,2)"
    ),
    "stream_customer_sales": (
        "customer_name string, total_orders bigint, total_sales decimal(20,2), "
        "largest_sales decimal(10,2)"
    ),
    "stream_monthly_sales": (
        "order_year int, order_month int, region string, n_lines bigint, "
        "total_sales decimal(20,2), total_profit decimal(20,2)"
    ),
    "stream_stock_levels": (
        "product_id bigint, units_ordered bigint, stock_left bigint, oversold boolean"
    ),
    "stream_order_intake": (
        "hour_start timestamp_ntz, status string, order_count bigint, total_revenue decimal(20,2), "
        "unknown_customer_orders bigint"
    ),
    "stream_order_lines": (
        "batch_id bigint, order_id bigint, customer_id bigint, placed_at timestamp_ntz, "
        "item_id bigint, product_name string, quantity int, unit_price decimal(10,2), "
        "discount_pct decimal(5,2)"
    ),
    "approx_distinct_customers": (
        "region string, category string, n_lines bigint, approx_customers bigint, "
        "approx_orders bigint"
    ),
    "approx_sales_quantiles": (
        "category string, pct int, n_values bigint, approx_sales decimal(10,2)"
    ),
    "approx_order_rank": "order_id string, sales decimal(10,2), approx_rank bigint",
    "approx_frequent_products": "product_id string, approx_lines bigint, total_lines bigint",
    "discount_margin_model": (
        "sub_category string, n_lines bigint, slope double, intercept double, "
        "break_even_discount double"
    ),
    "loss_risk_model": "row_id bigint, loss_probability double, is_loss boolean",
    "monthly_sales_forecast": (
        "category string, order_year int, order_month int, forecast_sales double"
    ),
    "customer_value_segments": (
        "customer_name string, total_orders bigint, total_sales decimal(20,2), idle_days int, "
        "segment_no int"
    ),
}
