"""Row-by-row reference implementations of jobs that can't be expressed in SQL, used as independent test oracles."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

from tests.support import read_input_rows
from tillbook.schema import (
    CHANNELS,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    STORED_TABLES,
    Field,
)

RULES = {
    "chk_customers_email": lambda row: "." in row.email.partition("@")[2],
    "chk_customers_signup_min": lambda row: row.signup_date.year >= 2020,
    "chk_products_price": lambda row: row.price > 0,
    "chk_products_cost": lambda row: row.cost_price >= 0,
    "chk_products_margin": lambda row: row.cost_price <= row.price,
    "chk_products_stock": lambda row: row.stock >= 0,
    "chk_orders_status": lambda row: row.status in (*ORDER_STATUSES, None),
    "chk_orders_channel": lambda row: row.channel in (*CHANNELS, None),
    "chk_orders_amount": lambda row: row.total_amount >= 0,
    "chk_items_qty": lambda row: row.quantity > 0,
    "chk_items_price": lambda row: row.unit_price >= 0,
    "chk_items_discount": lambda row: 0 <= row.discount_pct < 1,
    "chk_payments_status": lambda row: row.payment_status in (*PAYMENT_STATUSES, None),
    "chk_payments_method": lambda row: row.method in (*PAYMENT_METHODS, None),
    "chk_payments_amount": lambda row: row.amount >= 0,
}


def violates_rule(rule: str, record: dict) -> bool:
    try:
        return not RULES[rule](SimpleNamespace(**record))
    except (TypeError, AttributeError):
        return False


def _split_fields(line: str) -> list[str]:
    raw_fields = []
    for part in line.split(","):
        if raw_fields and raw_fields[-1].count('"') % 2:
            raw_fields[-1] += "," + part
        else:
            raw_fields.append(part)
    fields = [raw[1:-1].replace('""', '"') if '"' in raw else raw for raw in raw_fields]
    if any(
        '"' in raw and raw != '"' + field.replace('"', '""') + '"'
        for raw, field in zip(raw_fields, fields)
    ):
        raise ValueError(line)
    return fields


def _parse_field(text: str, column: Field):
    if not text:
        return column.default
    if column.type == "string" and len(text) <= column.max_length:
        return text
    if column.type == "boolean" and text.lower() in ("true", "false"):
        return text.lower() == "true"
    if column.type == "date" and date.fromisoformat(text).isoformat() == text:
        return date.fromisoformat(text)
    if column.type in ("int", "bigint") and re.fullmatch("-?[0-9]+", text):
        limit = 2**31 if column.type == "int" else 2**63
        if -limit <= int(text) < limit:
            return int(text)
    if column.type.startswith("decimal") and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        precision, scale = map(int, re.findall("[0-9]+", column.type))
        if len(text.partition(".")[2]) <= scale and abs(Decimal(text)) < 10 ** (
            precision - scale
        ):
            return Decimal(text)
    raise ValueError(text)


def parse_line(table: str, line: str | None) -> dict | None:
    """Parse a CSV line into a dict keyed by column name, or return None if it is malformed."""
    try:
        pairs = zip(_split_fields(line or ""), STORED_TABLES[table].fields, strict=True)
        return {column.name: _parse_field(field, column) for field, column in pairs}
    except ValueError:
        return None


def read_well_formed_imports(folder: str, table: str) -> list[dict]:
    lines = [
        row.csv_line
        for row in read_input_rows(folder, "import_rows")
        if row.target_table == table
    ]
    return [record for line in lines if (record := parse_line(table, line))]


def load(folder: str) -> tuple[list[tuple], dict[str, list[tuple]]]:
    """Simulate the import and return each row's outcome and the resulting stored tables."""
    import_rows = sorted(read_input_rows(folder, "import_rows"))
    tables = {name: read_input_rows(folder, name) for name in STORED_TABLES}
    outcomes = [
        (*row[:2], "UNKNOWN_TABLE", None)
        for row in import_rows
        if row.target_table not in tables
    ]
    for name, table in STORED_TABLES.items():
        parent_ids = {
            column: {row[0] for row in tables[parent]}
            for column, parent in table.parents.items()
        }
        unique_keys = table.unique_keys.values()
        seen_keys = {
            (key, *[getattr(row, column) for column in key])
            for row in tables[name]
            for key in unique_keys
        }
        for row in (row for row in import_rows if row.target_table == name):
            record = parse_line(name, row.csv_line)
            if record is None:
                outcome = "MALFORMED"
            elif any(
                value is None for column, value in record.items() if column != "phone"
            ):
                outcome = "MISSING_VALUE"
            elif any(violates_rule(rule, record) for rule in table.rules):
                outcome = "RULE_BROKEN"
            elif any(record[column] not in ids for column, ids in parent_ids.items()):
                outcome = "NO_PARENT"
            else:
                record_keys = {
                    (key, *[record[column] for column in key]) for key in unique_keys
                }
                outcome = "DUPLICATE" if record_keys & seen_keys else "LOADED"
                seen_keys |= record_keys
            if outcome == "LOADED":
                tables[name].append(tuple(record.values()))
            outcomes.append((row.row_id, name, outcome, record and record[table.id]))
    return outcomes, tables


def get_reject_reason(request, customer_ids: set[int], products: dict) -> str | None:
    """Return the reason an order request is invalid, or None if it is valid. Stock is not checked."""
    ids = request.product_ids or []
    quantities = request.quantities or []
    if not 0 < len(ids) == len(quantities) == len(set(ids) - {None}) or any(
        (q or 0) < 1 for q in quantities
    ):
        return "BAD_LISTS"
    if request.customer_id not in customer_ids:
        return "UNKNOWN_CUSTOMER"
    if request.channel not in (*CHANNELS, None) or request.method not in (
        *PAYMENT_METHODS,
        None,
    ):
        return "BAD_OPTION"
    if not all(
        product_id in products and products[product_id].is_active for product_id in ids
    ):
        return "UNAVAILABLE"
    return None


def place(folder: str) -> tuple[list[tuple], dict[int, int]]:
    """Simulate order placement and return the decision for each request and the remaining stock."""
    customer_ids = {row.customer_id for row in read_input_rows(folder, "customers")}
    products = {row.product_id: row for row in read_input_rows(folder, "products")}
    stock = {product_id: row.stock for product_id, row in products.items()}
    order_id = max(
        (row.order_id for row in read_input_rows(folder, "order_headers")), default=0
    )
    requests = {
        (row.requested_at, row.request_id): row
        for row in read_input_rows(folder, "order_requests")
    }
    decisions = []
    for _, request in sorted(requests.items()):
        reject_reason = get_reject_reason(request, customer_ids, products)
        requested_items = (
            {} if reject_reason else dict(zip(request.product_ids, request.quantities))
        )
        if reject_reason or any(
            quantity > stock[product_id]
            for product_id, quantity in requested_items.items()
        ):
            decisions.append(
                (request.request_id, reject_reason or "OUT_OF_STOCK", None, None)
            )
            continue
        order_id += 1
        for product_id, quantity in requested_items.items():
            stock[product_id] -= quantity
        total = sum(
            quantity * products[product_id].price
            for product_id, quantity in requested_items.items()
        )
        decisions.append((request.request_id, "PLACED", order_id, total))
    return decisions, stock
