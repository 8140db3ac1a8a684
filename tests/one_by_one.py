"""Pure-Python reference that applies pending rows sequentially, as a database would."""

from collections import Counter, defaultdict
from types import SimpleNamespace

from tests.support import read_table_rows


def insert_customers(data_dir):
    """Yield the request id, customer id, email and outcome of each insert request."""
    existing_customers = read_table_rows(data_dir, "shop_customers")
    ids, emails = (
        {row[column] for row in existing_customers}
        for column in ("customer_id", "email")
    )
    requests = read_table_rows(data_dir, "incoming_customers")
    for request in sorted(requests, key=lambda row: row["request_id"]):
        customer_id = request["customer_id"]
        email = request["email"]
        conditions = {
            "null_id": customer_id is None,
            "null_email": email is None,
            "duplicate_id": customer_id in ids,
            "duplicate_email": email in emails,
            "inserted": True,
        }
        outcome = next(filter(conditions.get, conditions))
        if outcome == "inserted":
            ids.add(customer_id)
            emails.add(email)
        yield request["request_id"], customer_id, email, outcome


def apply_batches(data_dir):
    """Apply each batch atomically; return the log, violations, new orders and items, and stock."""
    customer_ids = {
        row["customer_id"] for row in read_table_rows(data_dir, "shop_customers")
    }
    order_ids = {row["order_id"] for row in read_table_rows(data_dir, "shop_orders")}
    item_ids = {row["item_id"] for row in read_table_rows(data_dir, "shop_order_items")}
    stock = {
        row["product_id"]: row["stock_qty"]
        for row in read_table_rows(data_dir, "shop_products")
    }
    batches = defaultdict(lambda: ([], []))
    for table_index, table in enumerate(["incoming_orders", "incoming_order_items"]):
        for row in read_table_rows(data_dir, table):
            batches[row["batch_id"]][table_index].append(row)

    def count_pk_violations(key_counts, existing_keys):
        return sum(
            n
            for key, n in key_counts.items()
            if n > 1 or key is None or key in existing_keys
        )

    def count_fk_violations(rows, column, *parent_key_sets):
        return sum(
            all(row[column] not in keys for keys in [*parent_key_sets, {None}])
            for row in rows
        )

    result = SimpleNamespace(log=[], violations=[], orders=[], items=[], stock=stock)
    for batch_id, (orders, items) in sorted(batches.items()):
        order_id_counts = Counter(order["order_id"] for order in orders)
        item_id_counts = Counter(item["item_id"] for item in items)
        violation_counts = {
            "orders_pk": count_pk_violations(order_id_counts, order_ids),
            "items_pk": count_pk_violations(item_id_counts, item_ids),
            "orders_customer_fk": count_fk_violations(
                orders, "customer_id", customer_ids
            ),
            "items_product_fk": count_fk_violations(items, "product_id", stock),
            "items_order_fk": count_fk_violations(
                items, "order_id", order_ids, order_id_counts
            ),
        }
        if any(violation_counts.values()):
            result.violations += [
                (batch_id, name, n) for name, n in violation_counts.items() if n
            ]
            result.log.append((batch_id, False, 0, 0, 0))
            continue
        order_ids.update(order_id_counts)
        item_ids.update(item_id_counts)
        result.orders += orders
        result.items += items
        items_with_product = [item for item in items if item["product_id"] is not None]
        stock_deductions = [
            (item["product_id"], item["quantity"] or 0) for item in items_with_product
        ]
        for product_id, quantity in stock_deductions:
            if stock[product_id] is not None:
                stock[product_id] -= quantity
        result.log.append(
            (
                batch_id,
                True,
                len(orders),
                len(items),
                sum(n for _, n in stock_deductions),
            )
        )
    return result
