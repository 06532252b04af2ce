"""Tables for tests. Every name, address and corrupted value here is made up."""

import random
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.plans.listings import export as listings
from tillbook.plans.sales import export as sales
from tillbook.plans.shop.tables import SPECS, stored_name, pending_name, pending_schema

SCHEMAS = {
    **{stored_name(spec): spec.schema for spec in SPECS},
    **{pending_name(spec): pending_schema(spec) for spec in SPECS},
    listings.TABLE: listings.SCHEMA,
    sales.TABLE: sales.SCHEMA,
}

# The last two sort differently by code point than by UTF-16 unit.
NAMES = ["Ada", "ada", "Ada ", "", "Zoë", "Ａ", "\U0001f600"]
DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    *(date(2024, 8, day) for day in (1, 9, 10, 25, 26, 31)),
    date(2024, 9, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
PRICES = [
    Decimal(p) for p in ("0.01", "999.99", "1000", "2000", "2000.01", "3000", "3000.01")
]
STATUSES = [
    "Delivered",
    "Delivered",
    "delivered",
    "Cancelled",
    "CANCELLED",
    "Pending",
    "",
]


def to_arrow(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    """The rows as an Arrow table."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every known table to the folder; those that are not given are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """All tables, drawn from so few values that every kind of tie and clash occurs."""
    draw = _RandomSampler(seed)
    return {
        **_generate_shop_tables(draw),
        **_generate_pending_rows(draw),
        **_generate_pending_batches(draw),
        listings.TABLE: _generate_listings(draw),
        sales.TABLE: _generate_sales(draw),
    }


class _RandomSampler(random.Random):
    def usually(self, value: object, *others: object) -> object:
        """`value`, or one time in twenty null or one of `others`."""
        return self.choice([None, *others]) if self.random() < 0.05 else value

    def one_of(self, values: Sequence, *others: object) -> object:
        return self.usually(self.choice(values), *others)


def _generate_shop_tables(draw: _RandomSampler) -> dict[str, list[tuple]]:
    pick, number = draw.choice, draw.randrange
    states = ["Maharashtra", "maharashtra", "Maharashtra ", "Goa"]
    categories = ["Electronics", "Electronics", "electronics", "Garden", ""]
    discounts = [
        None,
        Decimal(0),
        Decimal("12.5"),
        Decimal(50),
        Decimal(100),
        Decimal("100.01"),
    ]
    return {
        "shop_customers": [
            (
                i,
                pick(NAMES),
                pick(NAMES),
                f"{number(40)}@mail.example",
                "Pune",
                pick(states),
            )
            + (pick(DAYS), pick([True, False, None]))
            for i in range(-1, 24)
        ],
        "shop_products": [
            (i, pick(NAMES), pick(categories), "Acme", pick(PRICES), number(-1, 25))
            for i in range(20)
        ],
        "shop_orders": [
            (
                i,
                pick([3, number(5, 26), number(5, 26)]),
                pick(DAYS),
                pick(STATUSES),
                pick(PRICES),
            )
            for i in range(60)
        ],
        "shop_order_items": [
            (i, number(10, 63), number(21), number(4), pick(PRICES), pick(discounts))
            for i in range(120)
        ],
    }


def _generate_pending_rows(draw: _RandomSampler) -> dict[str, list[tuple]]:
    some, flag = draw.one_of, [True, False]
    emails = [
        "",
        *(f"{i}@mail.example" for i in range(30, 90)),
        *["desk@mail.example"] * 30,
    ]
    return {
        "new_customers": [
            (turn, some(range(20, 80)), some(NAMES), "Rao", some(emails), "Pune", "Goa")
            + (some(DAYS), some(flag), draw.choice(flag))
            for turn in draw.sample(range(-100, 500), 200)
        ],
        "new_products": [
            (
                turn,
                some(range(15, 45)),
                some(NAMES),
                "Garden",
                "Acme",
                some(PRICES, Decimal(0)),
            )
            + (some(range(-1, 4)), draw.choice(flag))
            for turn in draw.sample(range(500), 80)
        ],
    }


def _generate_pending_batches(draw: _RandomSampler) -> dict[str, list[tuple]]:
    some, orders, items = draw.one_of, [], []
    for batch in draw.sample(range(1000), 400):
        order_ids = [
            draw.randrange(55, 330) for _ in range(draw.choice([0, 1, 1, 1, 1, 1, 2]))
        ]
        for order_id in order_ids:
            orders.append(
                (
                    len(orders),
                    batch,
                    draw.usually(order_id),
                    some(range(25)),
                    some(DAYS),
                )
                + (
                    some(STATUSES),
                    some(PRICES, Decimal(-1), Decimal(0)),
                    draw.random() < 0.5,
                )
            )
        for _ in range(draw.choice([0, 1, 1, 2, 2, 3])):
            items.append(
                (len(items), batch, some(range(110, 700)), some(order_ids or [7], 7))
                + (some(range(21)), some(range(1, 7), 0, -2), some(PRICES, Decimal(0)))
                + (some([Decimal(0), Decimal(100)], Decimal(101)), draw.random() < 0.5)
            )
    return {"new_orders": orders, "new_order_items": items}


def _generate_listings(draw: _RandomSampler) -> list[tuple]:
    prices = [
        '"₹1,250.50"',
        "1250.5",
        "₹ 8 ",
        "-₹0.005",
        "1.005",
        "1e2",
        "5d",
        "₹६४०",
        "1e14",
        "",
    ]
    ratings = [
        "4.5",
        " 4.50 ",
        "4",
        "0",
        "-0",
        "NaN",
        "5f",
        "45e-1",
        "7",
        "4.5\n",
        None,
        None,
    ]
    texts = [None, "Not Available", "", ' a,"b"\\ ', "one\ntwo\r\nthree", "NaN"]
    usual = [
        ("L1", "Kettle", text, price) for text in texts[:2] for price in prices[:2]
    ]
    return [
        (line_no,)
        + draw.choice([*usual, ("L2", draw.choice(texts), None, draw.one_of(prices))])
        + (
            draw.choice(ratings),
            draw.usually(3),
            draw.one_of(["Home"], "home", "Not Available"),
        )
        for line_no in draw.sample(range(1000), 300)
    ]


def _generate_sales(draw: _RandomSampler) -> list[tuple]:
    some = draw.one_of
    amounts = [
        Decimal(a)
        for a in ("100", "100.004", "99.995", "-0.005", "0", "-30", "12.3456")
    ]
    days = ["3/9/2022", "03/09/2022", "8/31/2023", "9/1/2023", "8/30/2024", "8/31/2024"]
    junk = ["2/30/2023", "3/9/22", " 3/9/2022", "13/1/2022", "soon"]
    discounts = [Decimal(0), Decimal("0.1"), Decimal("0.45")]

    def row(customer: str | None, sales: Decimal | None) -> tuple:
        order = (
            draw.randrange(150),
            some(["O1", "O2", "o1"]),
            some(days, *junk),
            None,
            "Post",
        )
        who = (
            customer,
            some(NAMES[-3:], *NAMES),
            some(["Home"], "Firm"),
            "Pune",
            some(["Goa"]),
        )
        what = (
            some(["P1", "P2", "P3"]),
            some(["Lamp"]),
            some(["A", "a"]),
            some(["x", "y"], "z"),
        )
        region = some(["East", "East", "West"])
        return (
            *order,
            *who,
            region,
            *what,
            sales,
            some([1]),
            some(discounts),
            some(amounts),
        )

    rows = [
        row(some([f"C{i}" for i in range(90)], "c1", ""), some(amounts))
        for _ in range(130)
    ]
    rows += [row("walk-in", some(amounts[3:])) for _ in range(70)] + [
        row("no-sales", None)
    ]
    rows += draw.sample(rows, 20)
    renamed = [(*r[:12], "Desk lamp", *r[13:]) for r in draw.sample(rows, 10)]
    return rows + renamed
