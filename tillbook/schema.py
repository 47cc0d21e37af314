"""Schemas and constraints for the five stored tables, and schemas for their change feeds.

Parquet does not enforce constraints, so they are declared once here and evaluated by the loader and quality checks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Default as-of date. Queries take it as a parameter and never read the system clock.
ANALYSIS_DATE = date(2026, 9, 4)

# Allowed values for the four categorical columns.
ORDER_STATUSES = ("PLACED", "SHIPPED", "COMPLETED", "CANCELLED", "RETURNED")
CHANNELS = ("WEB", "MOBILE_APP", "STORE", "MARKETPLACE")
PAYMENT_STATUSES = ("PAID", "PENDING", "FAILED", "REFUNDED")
PAYMENT_METHODS = ("UPI", "CREDIT_CARD", "DEBIT_CARD", "NET_BANKING", "WALLET", "COD")

AMOUNT = "decimal(12,2)"
FRACTION = "decimal(5,4)"


@dataclass(frozen=True)
class Field:
    """A column of a stored table. ``default`` replaces a missing value on import."""

    name: str
    type: str
    max_length: int | None = None
    default: int | bool | None = None
    optional: bool = False

    @property
    def required(self) -> bool:
        """Whether an imported row must provide a value."""
        return not self.optional and self.default is None


@dataclass(frozen=True)
class StoredTable:
    """A stored table definition. The first column is the primary key.

    ``rules`` maps check constraint names to SQL predicates that must not be false for any row. ``parents`` maps
    foreign key columns to the tables they reference. ``natural_keys`` maps names to additional unique keys.
    """

    name: str
    fields: tuple[Field, ...]
    rules: Mapping[str, str]
    parents: Mapping[str, str] = field(default_factory=dict)
    natural_keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def unique_keys(self) -> dict[str, tuple[str, ...]]:
        return {self.id: (self.id,), **self.natural_keys}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)


def _sql_in_predicate(column: str, values: tuple[str, ...]) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})"


CUSTOMERS = StoredTable(
    "customers",
    (
        Field("customer_id", "bigint"),
        Field("name", "string", max_length=100),
        Field("email", "string", max_length=150),
        Field("phone", "string", max_length=20, optional=True),
        Field("city", "string", max_length=80),
        Field("state", "string", max_length=80),
        Field("signup_date", "date"),
    ),
    rules={
        "chk_customers_email": "email LIKE '%@%.%'",
        "chk_customers_signup_min": "signup_date >= DATE '2020-01-01'",
    },
    natural_keys={"email": ("email",)},
)

PRODUCTS = StoredTable(
    "products",
    (
        Field("product_id", "bigint"),
        Field("product_name", "string", max_length=150),
        Field("category", "string", max_length=60),
        Field("price", AMOUNT),
        Field("cost_price", AMOUNT),
        Field("stock", "int", default=0),
        Field("is_active", "boolean", default=True),
    ),
    rules={
        "chk_products_price": "price > 0",
        "chk_products_cost": "cost_price >= 0",
        "chk_products_margin": "cost_price <= price",
        "chk_products_stock": "stock >= 0",
    },
)

ORDER_HEADERS = StoredTable(
    "order_headers",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("order_date", "date"),
        Field("status", "string", max_length=20),
        Field("channel", "string", max_length=20),
        Field("total_amount", AMOUNT),
    ),
    rules={
        "chk_orders_status": _sql_in_predicate("status", ORDER_STATUSES),
        "chk_orders_channel": _sql_in_predicate("channel", CHANNELS),
        "chk_orders_amount": "total_amount >= 0",
    },
    parents={"customer_id": "customers"},
)

ORDER_ITEMS = StoredTable(
    "order_items",
    (
        Field("order_item_id", "bigint"),
        Field("order_id", "bigint"),
        Field("product_id", "bigint"),
        Field("quantity", "int"),
        Field("unit_price", AMOUNT),
        Field("discount_pct", FRACTION, default=0),
    ),
    rules={
        "chk_items_qty": "quantity > 0",
        "chk_items_price": "unit_price >= 0",
        "chk_items_discount": "discount_pct >= 0 AND discount_pct < 1",
    },
    parents={"order_id": "order_headers", "product_id": "products"},
    natural_keys={"order_product": ("order_id", "product_id")},
)

PAYMENTS = StoredTable(
    "payments",
    (
        Field("payment_id", "bigint"),
        Field("order_id", "bigint"),
        Field("payment_date", "date"),
        Field("amount", AMOUNT),
        Field("method", "string", max_length=30),
        Field("payment_status", "string", max_length=20),
    ),
    rules={
        "chk_payments_status": _sql_in_predicate("payment_status", PAYMENT_STATUSES),
        "chk_payments_method": _sql_in_predicate("method", PAYMENT_METHODS),
        "chk_payments_amount": "amount >= 0",
    },
    parents={"order_id": "order_headers"},
)

# In dependency order: parent tables precede their child tables.
STORED_TABLES = {
    table.name: table
    for table in (CUSTOMERS, PRODUCTS, ORDER_HEADERS, ORDER_ITEMS, PAYMENTS)
}

# Unvalidated messages, delivered at least once and in any order. The first column is the message ID.
FEED_SCHEMAS = {
    "order_requests": (
        "request_id bigint, requested_at timestamp, customer_id bigint, product_ids array<bigint>, "
        "quantities array<int>, channel string, method string"
    ),
    "status_updates": (
        "update_id bigint, order_id bigint, new_status string, changed_at timestamp, changed_by string"
    ),
    "item_changes": (
        "item_change_id bigint, order_item_id bigint, change_type string, order_id bigint, product_id bigint, "
        f"quantity int, unit_price {AMOUNT}, discount_pct {FRACTION}, changed_at timestamp"
    ),
    "price_changes": f"price_change_id bigint, product_id bigint, new_price {AMOUNT}, changed_at timestamp",
    "delete_requests": "delete_id bigint, requested_at timestamp, customer_id bigint, order_id bigint",
    "import_rows": "row_id bigint, target_table string, csv_line string",
}

INPUT_SCHEMAS = {
    name: table.ddl for name, table in STORED_TABLES.items()
} | FEED_SCHEMAS

# Tables maintained by jobs and read by queries when present: all list price versions, all accepted status
# updates, and all status transitions.
PRICE_HISTORY = "product_price_history"
STATUS_LOG = "order_status_log"
STATUS_HISTORY = "order_status_history"
