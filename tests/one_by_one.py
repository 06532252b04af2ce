"""Naive reference implementation of the shop's constraints, applied one row or batch at a time."""

from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq

RUN_DATE = date(2024, 9, 1)
PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "item_id",
}
_DEFAULTS = {
    "is_premium": False,
    "stock_qty": 0,
    "status": "Pending",
    "discount_pct": 0,
}
_PARENT_TABLES = {"orders": ["customers"], "order_items": ["orders", "products"]}


def read(data_dir: str, table: str) -> list[dict]:
    """Read a table sorted by its first column, filling in defaults and the run date."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    rows = arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()
    for row in rows:
        if row.get("use_default"):
            row.update(
                {name: value for name, value in _DEFAULTS.items() if name in row}
            )
        if "order_date" in row:
            row["order_date"] = row["order_date"] or RUN_DATE
    return rows


def has_null(row: dict) -> bool:
    return any(
        v is None
        for name, v in row.items()
        if name not in ("is_premium", "discount_pct")
    )


def fails_check(row: dict) -> bool:
    return (
        min(row.get("unit_price", 1), row.get("quantity", 1)) <= 0
        or min(row.get("stock_qty", 0), row.get("total_amount", 0)) < 0
        or not 0 <= (row.get("discount_pct") or 0) <= 100
    )


class ReferenceDatabase:
    """In-memory model of the four shop tables that enforces constraints on insert."""

    def __init__(self) -> None:
        self.tables: dict[str, dict[int, dict]] = {name: {} for name in PRIMARY_KEYS}
        self.emails: set[str] = set()

    def add(self, table: str, row: dict) -> None:
        """Store a row without validation."""
        self.tables[table][row[PRIMARY_KEYS[table]]] = row
        if table == "customers":
            self.emails.add(row["email"])

    def insert(self, table: str, row: dict) -> str | None:
        """Insert a row, or return the first constraint it violates."""
        if has_null(row):
            return "not_null"
        if fails_check(row):
            return "check"
        if row[PRIMARY_KEYS[table]] in self.tables[table]:
            return "primary_key"
        if row.get("email") in self.emails:
            return "unique"
        if any(
            row[PRIMARY_KEYS[parent]] not in self.tables[parent]
            for parent in _PARENT_TABLES.get(table, [])
        ):
            return "foreign_key"
        return self.add(table, row)

    def place(self, orders: list[dict], items: list[dict]) -> str:
        """Apply one batch atomically and return its outcome."""
        products = self.tables["products"]
        order_ids = [order["order_id"] for order in orders]
        if any(map(has_null, orders + items)):
            return "not_null"
        if any(map(fails_check, orders + items)):
            return "check"
        for table, ids in ("orders", order_ids), (
            "order_items",
            [i["item_id"] for i in items],
        ):
            if len(set(ids)) < len(ids) or any(
                key in self.tables[table] for key in ids
            ):
                return "primary_key"
        fk_checks = [
            order["customer_id"] in self.tables["customers"] for order in orders
        ]
        fk_checks += [
            i["product_id"] in products and i["order_id"] in order_ids for i in items
        ]
        if not all(fk_checks):
            return "foreign_key"
        demand = Counter()
        for item in items:
            demand[item["product_id"]] += item["quantity"]
        if any(
            units > products[product]["stock_qty"] for product, units in demand.items()
        ):
            return "stock"

        for product, units in demand.items():
            products[product]["stock_qty"] -= units
        for table, rows in ("orders", orders), ("order_items", items):
            for row in rows:
                self.add(table, row)
        return "accepted"

    def rows(self, table: str, columns: list[str]) -> list[tuple]:
        return [
            tuple(row[name] for name in columns) for row in self.tables[table].values()
        ]


def load_reference_database(data_dir: str) -> ReferenceDatabase:
    """Load the stored tables without validation."""
    database = ReferenceDatabase()
    for table in PRIMARY_KEYS:
        for row in read(data_dir, f"shop_{table}"):
            database.add(table, row)
    return database


def apply_pending_batches(data_dir: str) -> tuple[ReferenceDatabase, list[tuple]]:
    """Apply pending batches; return the database and (batch_id, outcome, n_orders, n_items) per batch."""
    database = load_reference_database(data_dir)
    batches = defaultdict(lambda: ([], []))
    for table_index, table in enumerate(["new_orders", "new_order_items"]):
        for row in read(data_dir, table):
            batches[row["batch_id"]][table_index].append(row)
    outcomes = [
        (batch_id, database.place(orders, items), len(orders), len(items))
        for batch_id, (orders, items) in sorted(batches.items())
    ]
    return database, outcomes
