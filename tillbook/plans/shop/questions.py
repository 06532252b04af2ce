"""Standard queries over the shop tables. String comparisons are case- and whitespace-sensitive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import mean, price_tier
from tillbook.operators.joins import full_join_children, left_join_children
from tillbook.plans.shop.tables import CANCELLED, DELIVERED

_NAME = ("first_name", "last_name")
_ORDER = ("order_id", "order_date")


def names_and_cities(customers: DataFrame) -> DataFrame:
    """Return each customer's first name, last name and city."""
    return customers.select(*_NAME, "city")


def categories(products: DataFrame) -> DataFrame:
    """Return the distinct product categories."""
    return products.select("category").distinct()


def price_tiers(products: DataFrame) -> DataFrame:
    """Return each product's name, price and price tier."""
    tier = price_tier(F.col("unit_price")).alias("price_tier")
    return products.select("product_name", "unit_price", tier)


def orders_with_status(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Return orders with the given status."""
    return orders.filter(F.col("status") == status)


def products_above_price(
    products: DataFrame, category: str = "Electronics", price: int = 2000
) -> DataFrame:
    """Return products in `category` priced strictly above `price`."""
    return products.filter(
        (F.col("category") == category) & (F.col("unit_price") > price)
    )


def customers_joined_between(
    customers: DataFrame,
    state: str = "Maharashtra",
    start: date = date(2024, 1, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Return customers in `state` who joined between `start` and `end`, inclusive."""
    return customers.filter(
        (F.col("state") == state) & F.col("join_date").between(start, end)
    )


def customers_joined_in(customers: DataFrame, year: int = 2024) -> DataFrame:
    """Return customers who joined in the given calendar year.

    A range filter on the raw column allows predicate pushdown; `year(join_date)` would not.
    """
    return customers.filter(
        F.col("join_date").between(date(year, 1, 1), date(year, 12, 31))
    )


def orders_between(
    orders: DataFrame,
    start: date = date(2024, 8, 10),
    end: date = date(2024, 8, 25),
    excluded_status: str = CANCELLED,
) -> DataFrame:
    """Return orders dated `start` to `end`, inclusive, except those with `excluded_status`."""
    in_range = F.col("order_date").between(start, end)
    return orders.filter(in_range & (F.col("status") != excluded_status))


def order_count(orders: DataFrame) -> DataFrame:
    """Return a single row with the order count as total_orders."""
    return orders.agg(F.count("*").alias("total_orders"))


def revenue(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Return a single row with the total revenue for `status` (null if no orders match)."""
    return orders_with_status(orders, status).agg(
        F.sum("total_amount").alias("revenue")
    )


def revenue_by_status(orders: DataFrame) -> DataFrame:
    """Return order_count and revenue per status, sorted by revenue descending."""
    return (
        orders.groupBy("status")
        .agg(F.count("*").alias("order_count"), F.sum("total_amount").alias("revenue"))
        .orderBy(F.desc("revenue"), "status")
    )


def delivery_counts(orders: DataFrame) -> DataFrame:
    """Return a single row of delivered and not_delivered counts (null if there are no orders)."""
    is_delivered = F.col("status") == DELIVERED
    return orders.agg(
        F.sum(F.when(is_delivered, 1).otherwise(0)).alias("delivered"),
        F.sum(F.when(~is_delivered, 1).otherwise(0)).alias("not_delivered"),
    )


def average_prices(products: DataFrame) -> DataFrame:
    """Return the unrounded avg_price per category."""
    return products.groupBy("category").agg(mean("unit_price").alias("avg_price"))


def categories_above_avg_price(products: DataFrame, price: int = 2000) -> DataFrame:
    """Return avg_price for categories whose exact average price is strictly above `price`."""
    exceeds_threshold = F.sum("unit_price") > F.count("unit_price") * price
    return (
        products.groupBy("category")
        .agg(
            mean("unit_price").alias("avg_price"), exceeds_threshold.alias("is_costly")
        )
        .filter("is_costly")
        .drop("is_costly")
    )


def price_extremes(products: DataFrame) -> DataFrame:
    """Return the maximum and minimum price per category."""
    return products.groupBy("category").agg(
        F.max("unit_price").alias("most_expensive"),
        F.min("unit_price").alias("cheapest"),
    )


def orders_of_known_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders that have a matching customer, with the customer's name."""
    return orders.join(customers, "customer_id").select(*_ORDER, *_NAME, "total_amount")


def all_orders_with_names(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all orders with the customer's name (null if no customer matches)."""
    return customers.join(orders, "customer_id", "right").select(
        *_ORDER, "customer_id", *_NAME
    )


def all_customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join customers to orders. Customers with no orders appear once, with nulls."""
    return left_join_children(
        customers, orders.select("customer_id", *_ORDER), "customer_id"
    )


def all_customers_and_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Full outer join customers and orders, keeping unmatched rows from both sides."""
    names = customers.select("customer_id", *_NAME)
    dates = orders.select("customer_id", *_ORDER)
    return full_join_children(names, dates, "customer_id")


def items_with_products(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return items that have a matching order and product, with the product name and price paid."""
    return (
        items.join(orders.select("order_id"), "order_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select("order_id", "product_name", "quantity", "unit_price", "discount_pct")
    )
