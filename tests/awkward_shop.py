"""A small retail test dataset with frequent edge cases. All data is synthetic, including the malformed records.

The data is skewed: one hot customer, product, order and message each account for about a third of their table's rows.
Values are drawn from short lists, so ties, zero divisors, half cents and bucket boundaries are common. Some foreign
keys are orphaned, and feeds contain many nulls, duplicates and tied timestamps.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import at
from tillbook.schema import CHANNELS, ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES

CUSTOMERS, PRODUCTS, ORDERS = 330, 90, 1200
NAMES = [
    "Ada",
    "Ada",
    " Zoë ",
    "Zoe\u0308",
    'Bo "B" Lee, Jr.',
    "back\\slash\\",
    "名前",
    "",
]
CATEGORIES = [
    "Electronics",
    "Electronics",
    "Home & Kitchen",
    "Toys",
    "toys ",
    "ALL CATEGORIES",
]
AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "0.05", "10.10", "10.10", "33.35", "99.99", "2500.00")
]
DISCOUNTS = [
    Decimal(text)
    for text in ("0", "0", "0.05", "0.0501", "0.10", "0.15", "0.5", "0.9999")
]
BOUNDARY_DAYS = [
    date.fromisoformat(text)
    for text in (
        "2023-10-05 2023-12-31 2024-01-01 2024-02-29 2026-01-01 2026-03-07 2026-03-08 2026-06-05 2026-06-06 "
        "2026-07-01 2026-07-31 2026-08-01 2026-08-15 2026-08-31 2026-09-04 2026-09-05 2027-01-10"
    ).split()
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    generator = _ShopDataGenerator(seed)
    tables = generator.stored_tables()
    return (
        tables
        | generator.feeds(len(tables["order_items"]))
        | {"import_rows": generator.import_rows(tables)}
    )


class _ShopDataGenerator(random.Random):
    def key(self, num_keys: int, hot_key: int) -> int:
        """Return a random id that is skewed toward the hot key and occasionally references no existing row."""
        return (
            hot_key
            if self.random() < 1 / 3
            else self.randint(1, num_keys + num_keys // 20)
        )

    def day(self) -> date:
        day = date(2024, 1, 1) + timedelta(days=self.randrange(970))
        is_gap_month = (day.year, day.month) in ((2025, 3), (2025, 4))
        return (
            self.choice(BOUNDARY_DAYS) if is_gap_month or self.random() < 0.2 else day
        )

    def or_null(self, value):
        return None if self.random() < 0.04 else value

    def delivered(self, messages: list[tuple]) -> list[tuple]:
        deliveries = (
            messages
            + self.choices(messages, k=len(messages) // 10)
            + messages[:1] * (len(messages) // 2)
        )
        self.shuffle(deliveries)
        return deliveries

    def stored_tables(self) -> dict[str, list[tuple]]:
        pick = self.choice
        customers = [
            (
                row_id,
                pick(NAMES),
                f"{'Mm'[row_id % 2]}{row_id // 2}@shop.example",
                pick([None, "000 1234"]),
                pick(["Northam", "Northam", "northam ", f"Village {row_id % 9}"]),
                pick(["Uplands", "Lowlands"]),
                self.day(),
            )
            for row_id in range(1, CUSTOMERS + 1)
        ]
        products = []
        for row_id in [*range(1, PRODUCTS + 1), *range(501, 511)]:
            price = pick(AMOUNTS[1:])
            cost = pick([amount for amount in AMOUNTS if amount <= price])
            stock = pick([0, 0, 1, 5, 19, 20, 99, 100, 101, 101])
            category = "Unsold" if row_id == 501 else pick(CATEGORIES)
            products.append(
                (row_id, pick(NAMES), category, price, cost, stock, self.random() < 0.9)
            )
        products[2] = (
            3,
            "Best seller",
            "Electronics",
            Decimal("99.99"),
            Decimal("33.35"),
            120,
            True,
        )

        statuses = (*ORDER_STATUSES, *["COMPLETED"] * 6)
        orders = [
            (
                row_id,
                self.key(CUSTOMERS, 17),
                self.day(),
                pick(statuses),
                pick(CHANNELS),
                pick(AMOUNTS),
            )
            for row_id in range(1, ORDERS + 1)
        ]
        items = []
        for order_id in range(1, ORDERS + 20):
            basket = {self.key(PRODUCTS, 3) for _ in range(pick([0, 1, 1, 2, 3]))}
            basket |= {
                product + 1
                for product in basket
                if product > 40 and product % 7 and self.random() < 0.5
            }
            if order_id in (5, 6):
                basket = set(range(1, PRODUCTS - order_id))
            for product_id in sorted(basket):
                items.append(
                    (
                        len(items) + 1,
                        order_id,
                        product_id,
                        pick([1, 1, 2]),
                        pick(AMOUNTS),
                        pick(DISCOUNTS),
                    )
                )
        payments = [
            (
                row_id,
                self.key(ORDERS, 9),
                self.day(),
                pick(AMOUNTS),
                pick(PAYMENT_METHODS),
                pick(PAYMENT_STATUSES),
            )
            for row_id in range(1, 2 * ORDERS)
        ]
        return {
            "customers": customers,
            "products": products,
            "order_headers": orders,
            "order_items": items,
            "payments": payments,
        }

    def feeds(self, item_count: int) -> dict[str, list[tuple]]:
        pick, or_null = self.choice, self.or_null

        def random_timestamp():
            return at(self.randrange(40) * 3 * 3600 - pick([0, 0, 0.25]))

        def make_order_request(event_id):
            size = pick([0, 1, 1, 1, 1, 1, 2, 2, 2, 3, 4])
            product_ids = [or_null(self.key(PRODUCTS, 3)) for _ in range(size)]
            quantities = [
                pick([*[1, 1, 2, 3] * 8, 0, -1, None, 2**31 - 1])
                for _ in range(size + (event_id % 40 == 0))
            ]
            options = pick([*CHANNELS * 4, None, "web"]), pick(
                [*PAYMENT_METHODS * 3, None, "UPI "]
            )
            return (
                event_id,
                random_timestamp(),
                or_null(self.key(CUSTOMERS, 17)),
                or_null(product_ids),
                or_null(quantities),
                *options,
            )

        def make_status_update(event_id):
            status = or_null(pick([*ORDER_STATUSES * 3, "shipped", "LOST"]))
            order_id = or_null(self.key(ORDERS, 9) if event_id % 2 else self.key(60, 9))
            return event_id, order_id, status, random_timestamp(), or_null("desk")

        def make_item_change(event_id):
            operation = or_null(
                pick([*["INSERT", "UPDATE", "UPDATE", "DELETE"] * 3, "update"])
            )
            quantity = pick([1, 1, 2, 3, 5, 0])
            price = pick([*AMOUNTS, Decimal(-1)])
            values = (
                self.key(ORDERS, 9),
                self.key(PRODUCTS, 3),
                quantity,
                price,
                pick([*DISCOUNTS, Decimal(1)]),
            )
            return (
                event_id,
                item_count + 20 - self.key(200, 30),
                operation,
                *map(or_null, values),
                random_timestamp(),
            )

        def make_price_change(event_id):
            changed_at = at(-self.randrange(100) * 10 * 86_400 + pick([-1, 0, 3600]))
            return (
                event_id,
                or_null(self.key(PRODUCTS, 3)),
                or_null(pick([*AMOUNTS, *AMOUNTS[-2:] * 3])),
                changed_at,
            )

        def make_delete_request(event_id):
            return (
                event_id,
                random_timestamp(),
                pick([None, self.key(CUSTOMERS, 335)]),
                pick([None, self.key(ORDERS, 1205)]),
            )

        feed_specs = {
            "order_requests": (make_order_request, 1500),
            "status_updates": (make_status_update, 2600),
            "item_changes": (make_item_change, 900),
            "price_changes": (make_price_change, 2600),
            "delete_requests": (make_delete_request, 60),
        }
        return {
            name: self.delivered(
                [make_event(event_id) for event_id in range(1, count + 1)]
            )
            for name, (make_event, count) in feed_specs.items()
        }

    def import_rows(self, tables: dict[str, list[tuple]]) -> list[tuple]:
        edge_cases = [
            "",
            '""',
            " ",
            "-1",
            "0",
            "1.",
            "1e2",
            "+5",
            "1.234567",
            "2026-02-30",
            "2019-12-31",
            "TRUE",
            "yes",
        ]
        edge_cases += [
            'a"b',
            '"a"b',
            "x" * 200,
            "9" * 20,
            "1,2",
            "007",
            "paid",
            "0001-01-01",
            "1582-10-10",
        ]

        def make_csv_field(value) -> str:
            text = "" if value is None else str(value)
            if self.random() < 0.05:
                return self.choice(edge_cases)
            return (
                '"' + text.replace('"', '""') + '"'
                if set(text) & {",", '"'} or self.random() < 0.1
                else text
            )

        def maybe_replace_id(original_id: int) -> int:
            return original_id if self.random() < 0.3 else 10_000 + self.randrange(150)

        rows = []
        for _ in range(1200):
            table = self.choice(list(tables))
            values = list(self.choice(tables[table]))
            for index in range(
                {"order_headers": 2, "order_items": 3, "payments": 2}.get(table, 1)
            ):
                values[index] = maybe_replace_id(values[index])
            if table == "customers" and self.random() < 0.8:
                values[2] = f"new{self.randrange(300)}@shop.example"
            target_table = self.choice([table] * 40 + [table.upper(), None])
            rows.append(
                (target_table, self.or_null(",".join(map(make_csv_field, values))))
            )
        return [(row_id, *row) for row_id, row in enumerate(self.delivered(rows), 1)]
