"""Reporting job that runs the standard shop queries and writes their results."""

from functools import partial

from pyspark.sql import DataFrame

from tillbook.concurrency import run_concurrently
from tillbook.operators.reports import row_counts, cast_decimals_to_double
from tillbook.plans.shop import questions
from tillbook.plans.shop.tables import Shop
from tillbook.sources.tables import TableFolder


def build_report_tables(shop: Shop) -> dict[str, DataFrame]:
    """Build the eighteen report tables, keyed by the name of the equivalent standalone query."""
    customers, products, orders, items = shop
    return {
        "table_scan": customers,
        "select_columns": questions.names_and_cities(customers),
        "distinct_values": questions.categories(products),
        "filter_equals": questions.orders_with_status(orders),
        "filter_conjunction": questions.products_above_price(products),
        "filter_date_range": questions.customers_joined_between(customers),
        "filter_range_excluding": questions.orders_between(orders),
        "count_rows": questions.order_count(orders),
        "filtered_sum": questions.revenue(orders),
        "group_average": questions.average_prices(products),
        "revenue_by_status": questions.revenue_by_status(orders),
        "group_min_max": questions.price_extremes(products),
        "group_having": questions.categories_above_avg_price(products),
        "join_inner": questions.orders_of_known_customers(customers, orders),
        "join_left": questions.all_customers_with_orders(customers, orders),
        "join_three_way": questions.items_with_products(orders, items, products),
        "price_tier": questions.price_tiers(products),
        "conditional_counts": questions.delivery_counts(orders),
    }


def write_report(shop: Shop, output_dir: str) -> DataFrame:
    """Write each report table in full, overwriting existing ones. Return (question, n_rows)."""
    spark = shop.customers.sparkSession
    output = TableFolder(spark, output_dir)
    writes = {
        query_name: partial(output.replace, query_name, cast_decimals_to_double(df))
        for query_name, df in build_report_tables(shop).items()
    }
    return row_counts(run_concurrently(spark, writes), label="question")
