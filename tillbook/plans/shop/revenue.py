"""Revenue computed from order items: quantity times the price paid, less the discount."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import net_amount, price_tier, round_to_cents
from tillbook.operators.joins import join_per_key
from tillbook.plans.shop.tables import CANCELLED, DELIVERED


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose stored total_amount differs from the net total of their items."""
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("n_items"), _net_revenue().alias("items_total")
    )
    return (
        orders.join(item_totals, "order_id", "left")
        .select(
            "order_id",
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "total_amount",
            F.coalesce("items_total", F.lit(0)).alias("items_total"),
        )
        .withColumn("difference", F.col("total_amount") - F.col("items_total"))
        .filter(F.col("difference") != 0)
    )


def monthly_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate non-cancelled orders, units and revenue by month, category and list-price tier."""
    order_months = orders.filter(F.col("status") != CANCELLED).select(
        "order_id", F.trunc("order_date", "month").alias("order_month")
    )
    product_tiers = products.select(
        "product_id", "category", price_tier(F.col("unit_price")).alias("price_tier")
    )
    return (
        items.join(order_months, "order_id")
        .join(product_tiers, "product_id")
        .groupBy("order_month", "category", "price_tier")
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.sum("quantity").alias("units"),
            _net_revenue().alias("revenue"),
        )
    )


def best_sellers(
    orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` products per category by delivered revenue, including ties.

    Only distinct revenues are ranked within a category, and each task keeps its top `k` before
    the shuffle. This avoids partition skew from large categories or many ties.
    """
    delivered = orders.filter(F.col("status") == DELIVERED).select(
        "order_id", "customer_id"
    )
    product_sales = (
        items.join(delivered, "order_id")
        .groupBy("product_id")
        .agg(
            _net_revenue().alias("revenue"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )
    output_cols = ["category", "product_id", "product_name", "revenue", "n_customers"]
    product_sales = product_sales.join(products, "product_id").select(*output_cols)
    rank_window = Window.partitionBy("category").orderBy(F.desc("revenue"))
    ranks = (
        product_sales.groupBy("category", "revenue")
        .count()
        .withColumn("level", F.row_number().over(rank_window))
        .filter(F.col("level") <= k)
        .withColumn("rank", F.sum("count").over(rank_window) - F.col("count") + 1)
        .filter(F.col("rank") <= k)
    )
    return join_per_key(product_sales, ranks, ["category", "revenue"]).select(
        *output_cols, "rank"
    )


def _net_revenue() -> Column:
    """Return an aggregate expression that sums exact net item amounts and rounds only the total."""
    net = net_amount(F.col("unit_price"), F.col("quantity"), F.col("discount_pct"))
    return round_to_cents(F.sum(net))
