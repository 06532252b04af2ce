"""Predefined queries that stream the tables in a directory and return the final result.

Checkpoints and output are stored in scratch space. Monetary amounts are returned as doubles.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.reports import cast_decimals_to_double
from tillbook.plans.listings import export as listings_export
from tillbook.plans.sales import export as sales_export
from tillbook.plans.shop.order_book import OrderBook
from tillbook.plans.shop.tables import read_shop
from tillbook.sources.scratch import scratch_path
from tillbook.streaming import listings, orders, sales
from tillbook.streaming.runner import await_termination


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the listings stream and return the cleaned, deduplicated listings."""
    output_dir = _run_stream_to_completion(
        spark, listings.start_cleaning, data_dir, listings_export.TABLE
    )
    return cast_decimals_to_double(listings.read_cleaned(spark, output_dir))


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, sales, profit and largest sale per customer, excluding duplicates."""
    output_dir = _run_stream_to_completion(
        spark, sales.start_customer_totals, data_dir, sales_export.TABLE
    )
    return cast_decimals_to_double(
        sales.customer_totals_table(spark, output_dir).read()
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, sales and profit by event date and region, including late data."""
    output_dir = _run_stream_to_completion(
        spark, sales.start_daily_sales, data_dir, sales_export.TABLE
    )
    return cast_decimals_to_double(sales.daily_sales_table(spark, output_dir).read())


def stream_place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place the incoming order batches and return `units_sold` and `stock_qty` per product."""
    initial_shop = read_shop(spark, data_dir)
    book_dir = scratch_path(spark, "book")
    await_termination(*orders.start_order_placement(initial_shop, data_dir, book_dir))
    final_shop = OrderBook.open(initial_shop, book_dir).shop()
    opening_stock_df = initial_shop.products.select(
        "product_id", F.col("stock_qty").alias("opening_qty")
    )
    units_sold = (F.col("opening_qty") - F.col("stock_qty")).alias("units_sold")
    stock_df = final_shop.products.join(opening_stock_df, "product_id")
    return stock_df.select("product_id", units_sold, "stock_qty")


def _run_stream_to_completion(
    spark: SparkSession,
    start_stream: Callable[[SparkSession, str, str], list[StreamingQuery]],
    data_dir: str,
    table: str,
) -> str:
    """Stream all of a table's files into a new output directory and return its path."""
    output_dir = scratch_path(spark, "stream")
    # The braces make the path a glob pattern, which unlike a plain path can match a single file.
    await_termination(
        *start_stream(spark, f"{data_dir}/{{{table}.parquet}}", output_dir)
    )
    return output_dir
