"""Schemas and constraints for the shop tables.

A shop directory stores each table as `shop_<name>` and its pending inserts as `new_<name>`.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillbook.operators.rules import Field, TableSpec, apply_defaults
from tillbook.sources.tables import TableFolder

MONEY = DecimalType(18, 2)

# Order statuses used by the jobs. The status column is free text, so other values can occur.
PENDING = "Pending"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"

CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", LongType()),
        Field("first_name", StringType()),
        Field("last_name", StringType()),
        Field("email", StringType(), unique=True),
        Field("city", StringType()),
        Field("state", StringType()),
        Field("join_date", DateType()),
        Field("is_premium", BooleanType(), required=False, default=False),
    ),
)
PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", LongType()),
        Field("product_name", StringType()),
        Field("category", StringType()),
        Field("brand", StringType()),
        Field("unit_price", MONEY, check="unit_price > 0"),
        Field("stock_qty", LongType(), default=0, check="stock_qty >= 0"),
    ),
)
ORDERS = TableSpec(
    "orders",
    (
        Field("order_id", LongType()),
        Field("customer_id", LongType(), references=CUSTOMERS.name),
        Field("order_date", DateType()),
        Field("status", StringType(), default=PENDING),
        Field("total_amount", MONEY, check="total_amount >= 0"),
    ),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    (
        Field("item_id", LongType()),
        Field("order_id", LongType(), references=ORDERS.name),
        Field("product_id", LongType(), references=PRODUCTS.name),
        Field("quantity", LongType(), check="quantity > 0"),
        Field("unit_price", MONEY, check="unit_price > 0"),
        Field(
            "discount_pct",
            DecimalType(5, 2),
            required=False,
            default=0,
            check="discount_pct BETWEEN 0 AND 100",
        ),
    ),
)
SPECS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)


class Shop(NamedTuple):
    """DataFrames for the four shop tables."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame


def stored_name(spec: TableSpec) -> str:
    """Return the name of the stored table in a shop directory."""
    return f"shop_{spec.name}"


def pending_name(spec: TableSpec) -> str:
    """Return the name of the pending inserts table in a shop directory."""
    return f"new_{spec.name}"


def rejected_name(spec: TableSpec) -> str:
    """Return the name of the rejected rows table."""
    return f"rejected_{spec.name}"


def pending_schema(spec: TableSpec) -> StructType:
    """Return the schema of a table's pending inserts.

    `insert_id` gives the arrival order and `batch_id` identifies an order's or item's transaction.
    `use_default` is true when the insert omitted the column that has a default.
    """
    id_cols = (
        ["insert_id", "batch_id"] if spec in (ORDERS, ORDER_ITEMS) else ["insert_id"]
    )
    id_fields = [StructField(name, LongType()) for name in id_cols]
    return StructType(
        [*id_fields, *spec.schema, StructField("use_default", BooleanType())]
    )


def read_stored(spark: SparkSession, shop_dir: str, spec: TableSpec) -> DataFrame:
    """Read a stored table with its declared schema."""
    return TableFolder(spark, shop_dir).read(stored_name(spec), spec.schema)


def read_pending(spark: SparkSession, shop_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table's raw pending inserts."""
    return TableFolder(spark, shop_dir).read(pending_name(spec), pending_schema(spec))


def read_shop(spark: SparkSession, shop_dir: str) -> Shop:
    """Read all four tables with their declared schemas."""
    return Shop(*(read_stored(spark, shop_dir, spec) for spec in SPECS))


def stamp_date(orders: DataFrame, run_date: date | None = None) -> DataFrame:
    """Fill null order dates with `run_date`, which defaults to the current date."""
    default_date = F.current_date() if run_date is None else F.lit(run_date)
    return orders.withColumn("order_date", F.coalesce("order_date", default_date))


def fill_insert_defaults(
    inserts: DataFrame, spec: TableSpec, run_date: date | None = None
) -> DataFrame:
    """Apply defaults to omitted columns and, for orders, fill missing dates with the run date."""
    with_defaults = apply_defaults(inserts, spec, omitted="use_default")
    return stamp_date(with_defaults, run_date) if spec == ORDERS else with_defaults
