"""Generators for small synthetic tables in which nearly every value is an edge case.

Values are sampled from small pools to produce many nulls, ties, duplicate keys and orphaned
foreign keys.
"""

import random
from datetime import date, datetime
from decimal import Decimal

from tillbook.schemas import SALES_RAW, TABLES


def _parse_decimals(text):
    return [None, *map(Decimal, text.split())]


NAMES = [
    None,
    "",
    "Ana",
    "ana",
    "Ana ",
    "An\u00e1",
    "Ana\u0301",
    "\U0001f600",
    "\uff5a",
    "N" * 101,
]
NAMES += [f"Buyer {number}" for number in range(14)] + ["Walk-in"] * 12
LABELS = [None, "", "West", "west", "West ", "null", "L" * 51]
DATE_TEXTS = [
    *(
        None,
        "",
        "unknown",
        "2016-06-12",
        "2/30/2016",
        "13/1/2016",
        "6/12-2016",
        "6/12/16",
    ),
    *(
        " 6/12/2016",
        "6/12/2016\n",
        "6/12/2016 10:00",
        "\u0666/12/2016",
        "1/1/0000",
        "0/1/2016",
    ),
    *(
        "6/11/2016",
        "6/12/2016",
        "06-12-2016",
        "7-17-2016",
        "7/18/2016",
        "2/29/2016",
        "12/31/2016",
    ),
    *("1/1/2017", "6/1/2017", "12/31/2017", "1/1/2018", "06/30/2018", "10/10/1582"),
]
DAYS = [
    None,
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
DAYS += [date(2024, 7, 31), *(date(2024, 8, day) for day in (1, 9, 10, 25, 26, 31))]
AMOUNTS = _parse_decimals("-5.00 0.00 0.01 9.99 9.99 9.99 1000.00 1000.01 99999999.99")

VALUES = {
    "customer_name": NAMES,
    "first_name": NAMES[:5],
    "last_name": NAMES[:3],
    "segment": [None, "", "Retail"],
    "country": ["Varnesia"],
    "city": [None, 'The "Old", Town', "Two\nLines"],
    "state": [None, "Maharashtra", "maharashtra"],
    "postal_code": ["00123", "9" * 21],
    "region": LABELS,
    "category": [*LABELS[:4], "Electronics"],
    "sub_category": LABELS,
    "product_name": [
        None,
        "",
        "Lamp",
        "lamp",
        "back\\slash\\",
        "P" * 255,
        "\U0001f600" * 256,
    ],
    "status": [
        None,
        "Delivered",
        "Delivered",
        "Delivered",
        "delivered",
        "Cancelled",
        "Pending",
    ],
    "sales": AMOUNTS,
    "profit": _parse_decimals("-99999999.99 -0.01 0.00 3.50"),
    "total_amount": _parse_decimals("0.00 0.01 1000.00 2000.00"),
    "unit_price": _parse_decimals(
        "-50 0 0.01 999.99 1000 2000 2000.01 3000 3000.01 99999999.99"
    ),
    "discount": _parse_decimals("0.00 0.10 0.50"),
    "discount_pct": _parse_decimals("0.00 12.50 50.00 150.00"),
    "quantity": [None, -2, 0, 1, 1, 1, 10, 2**31 - 1],
    "stock_qty": [None, 0, 5, -(2**31)],
    "join_date": DAYS,
    "order_date": DAYS,
    "email": [
        None,
        "",
        "A1@example.test",
        *(f"a{number}@example.test" for number in range(40)),
    ],
    # Includes a timestamp in a daylight saving gap and one before the Unix epoch.
    "placed_at": [
        None,
        datetime(2026, 1, 1, 23, 59, 59, 999999),
        datetime(2026, 1, 2),
        datetime(2026, 3, 8, 2, 30),
        datetime(1969, 12, 31, 23, 10),
    ],
}
INVALID_NUMBERS = [
    "N/A",
    "$41.50",
    "1,204.50",
    " 5",
    "+5",
    "1e3",
    "5.",
    ".5",
    "-",
    "5\n",
    "9" * 40,
]
BOUNDARY_NUMBERS = [
    "0.005",
    "-0.005",
    "007",
    "-0",
    "99.994",
    "99.995",
    "99999999.995",
    "2147483648",
]


def tables(seed):
    """Generate rows for all twelve tables, enforcing only their key constraints."""
    rng = random.Random(seed)

    def generate_rows(table, ids, **pools):
        id_column, *other_columns = TABLES[table].names
        pools = {**VALUES, **pools}
        return [
            {
                id_column: id_,
                **{name: rng.choice(pools[name]) for name in other_columns},
            }
            for id_ in ids
        ]

    def with_duplicates(rows, count):
        return rng.sample(rows + rng.choices(rows, k=count), len(rows) + count)

    order_ids = [None, "", "o1", "O1 ", *(f"O{number}" for number in range(150))]
    product_ids = [None, "", *(f"P{number}" for number in range(200))]
    sales_rows = generate_rows(
        "sales_raw",
        range(-5, 400),
        order_id=order_ids,
        order_date=DATE_TEXTS,
        product_id=product_ids,
    )
    for sales_row in sales_rows[::2]:
        sales_row["product_name"] = f"Name {rng.randrange(150)}"

    customer_ids = [None, 404, *range(22)]
    shop_product_ids = [None, 404, *range(22)]
    return {
        "sales_raw": with_duplicates(sales_rows, 40),
        "landing_files": generate_landing_files(rng, sales_rows),
        "ledger_orders": generate_rows(
            "ledger_orders", order_ids[1::2], product_id=product_ids
        ),
        "ledger_customers": generate_rows("ledger_customers", range(5, 160, 3)),
        "shop_customers": [
            {**row, "email": f"a{row['customer_id']}@example.test"}
            for row in generate_rows("shop_customers", range(20))
        ],
        "shop_products": generate_rows("shop_products", range(20)),
        "shop_orders": generate_rows(
            "shop_orders",
            range(60),
            customer_id=[None, 404, 3, 3, 3, 3, 3, *range(0, 22, 2)],
        ),
        "shop_order_items": generate_rows(
            "shop_order_items",
            range(2**40, 2**40 + 120),
            order_id=[None, 404, 404, *range(65)],
            product_id=shop_product_ids,
        ),
        "incoming_customers": generate_rows(
            "incoming_customers", range(90), customer_id=[None, *range(17, 40)]
        ),
        "incoming_products": generate_rows(
            "incoming_products", range(60), product_id=[None, *range(17, 35)]
        ),
        "incoming_orders": with_duplicates(
            generate_rows(
                "incoming_orders",
                rng.choices(range(-3, 110), k=80),
                order_id=[None, *range(58, 80)],
                customer_id=customer_ids,
            ),
            4,
        ),
        "incoming_order_items": with_duplicates(
            generate_rows(
                "incoming_order_items",
                rng.choices(range(-3, 110), k=130),
                item_id=[None, *range(2**40 + 117, 2**40 + 220)],
                order_id=[None, *range(50, 80)],
                product_id=shop_product_ids,
            ),
            5,
        ),
    }


def csv_text(rng, records):
    """Serialize records as CSV with mixed line endings, redundant quoting and blank lines."""

    def format_field(text):
        needs_quotes = any(character in text for character in ',"\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.1
            else text
        )

    lines = [",".join(map(format_field, record)) or '""' for record in records]
    endings = [rng.choice(["\n", "\n", "\r\n", "\n\n", "\r\n\r\n"]) for _ in lines[:-1]]
    body = "".join(map("".join, zip(lines, [*endings, rng.choice(["", "\n", "\r\n"])])))
    return rng.choice(["", "", "\ufeff", "\n", "\ufeff\r\n"]) + body


def generate_landing_files(rng, sales_rows):
    """Generate landing files with deliberately malformed records and headers."""

    def generate_record():
        fields = [
            "" if value is None else str(value)
            for value in rng.choice(sales_rows).values()
        ]
        fault_type = rng.randrange(12)
        if fault_type < 3:
            fields[rng.choice([0, 14, 15, 16, 17])] = rng.choice(
                INVALID_NUMBERS + BOUNDARY_NUMBERS
            )
        elif fault_type < 5:
            fields[11] = rng.choice(
                ["a\r\nb", "a\n\nb\n", '"', '",\n"', " a ", "#a", "a\rb", "\\"]
            )
        elif fault_type == 5:
            fields = rng.choice(
                [fields[:-1], [*fields, ""], [*fields, "x", "y"], [""], [" "]]
            )
        return fields

    names = SALES_RAW.names
    titles = [name.replace("_", rng.choice(" -")).title() for name in names]
    headers = [names, titles] * 4 + [
        names[::-1],
        names[:-1],
        [";".join(names)],
        generate_record(),
    ]
    texts = [
        csv_text(rng, [header, *(generate_record() for _ in range(40))])
        for header in headers
    ]
    texts += [texts[0], None, "", "\ufeff", "\r\n\n", csv_text(rng, [titles])]
    rng.shuffle(texts)
    file_names = ["orders.csv", "../a b%20+.csv", ""]
    return [
        (file_id, rng.choice(file_names), rng.choice(VALUES["placed_at"]), text)
        for file_id, text in enumerate(texts, start=-2)
    ]
