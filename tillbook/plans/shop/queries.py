"""Predefined queries over a shop data directory. Amounts are returned as doubles.

Queries that write use a scratch directory and leave `data_dir` unchanged.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.operators import ordering, profiling, rules
from tillbook.operators.reports import (
    union_with_label,
    union_all,
    cast_decimals_to_double,
)
from tillbook.plans.shop import loading, questions, report, revenue, tables
from tillbook.plans.shop.batches import (
    VIOLATION_FLAGS,
    OrderBatches,
    lower_stock,
    validate_batches,
)
from tillbook.plans.shop.order_book import OrderBook, place_pending_orders
from tillbook.plans.shop.tables import (
    CUSTOMERS,
    DELIVERED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SPECS,
    fill_insert_defaults,
    read_shop,
    read_stored,
    read_pending,
    stored_name,
)
from tillbook.sources.by_date import read_date_range, write_by_date
from tillbook.sources.scratch import scratch_path
from tillbook.sources.sql import run_sql
from tillbook.sources.tables import TableFolder

# Queries fill missing order dates with a fixed date for reproducibility. Jobs use the current date.
RUN_DATE = date(2024, 9, 1)

BIG_SPENDERS_BY_STATE = """
WITH spenders AS (
    SELECT customer_id, sum(total_amount) AS spend
    FROM orders
    WHERE status = :status
    GROUP BY customer_id
)
SELECT state, count(*) AS n_customers, sum(spend) AS revenue
FROM spenders JOIN customers USING (customer_id)
WHERE spend * (SELECT count(*) FROM spenders) > (SELECT sum(spend) FROM spenders)
GROUP BY state
"""


# Selections


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows and columns of the customers table."""
    return read_stored(spark, data_dir, CUSTOMERS)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first name, last name and city."""
    return questions.names_and_cities(read_stored(spark, data_dir, CUSTOMERS))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product categories."""
    return questions.categories(read_stored(spark, data_dir, PRODUCTS))


def price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each product as Budget, Mid-Range or Premium."""
    return cast_decimals_to_double(
        questions.price_tiers(read_stored(spark, data_dir, PRODUCTS))
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders."""
    return cast_decimals_to_double(
        questions.orders_with_status(read_stored(spark, data_dir, ORDERS))
    )


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return electronics priced above 2000."""
    return cast_decimals_to_double(
        questions.products_above_price(read_stored(spark, data_dir, PRODUCTS))
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in Maharashtra who joined in 2024."""
    return questions.customers_joined_between(read_stored(spark, data_dir, CUSTOMERS))


def filter_range_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders dated 10 to 25 August 2024, excluding cancelled orders."""
    return cast_decimals_to_double(
        questions.orders_between(read_stored(spark, data_dir, ORDERS))
    )


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who joined in 2024, using predicate pushdown to skip other years."""
    return questions.customers_joined_in(read_stored(spark, data_dir, CUSTOMERS))


def date_partitioned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all orders partitioned by month, then read only the August 2024 partition."""
    path = scratch_path(spark, "orders-by-date")
    write_by_date(read_stored(spark, data_dir, ORDERS), path, "order_date")
    start, end = date(2024, 8, 1), date(2024, 8, 31)
    return cast_decimals_to_double(
        read_date_range(spark, path, ORDERS.schema, "order_date", start, end)
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a sort_position to each order, ordered by date, amount descending, then ID."""
    orders = read_stored(spark, data_dir, ORDERS)
    order_by = ["order_date", F.desc("total_amount"), "order_id"]
    return cast_decimals_to_double(
        ordering.with_row_numbers(orders, "sort_position", order_by)
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten orders by amount, breaking ties by lowest ID."""
    orders = read_stored(spark, data_dir, ORDERS)
    return cast_decimals_to_double(
        ordering.top_k(orders, [F.desc("total_amount"), "order_id"], k=10)
    )


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers with above-average delivered spend by state, using Spark SQL."""
    views = {
        spec.name: read_stored(spark, data_dir, spec) for spec in (CUSTOMERS, ORDERS)
    }
    return cast_decimals_to_double(
        run_sql(spark, BIG_SPENDERS_BY_STATE, views, {"status": DELIVERED})
    )


# Aggregates


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all orders."""
    return questions.order_count(read_stored(spark, data_dir, ORDERS))


def filtered_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue from delivered orders."""
    return cast_decimals_to_double(
        questions.revenue(read_stored(spark, data_dir, ORDERS))
    )


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue per status, sorted by revenue descending."""
    return cast_decimals_to_double(
        questions.revenue_by_status(read_stored(spark, data_dir, ORDERS))
    )


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered and undelivered order counts in a single row."""
    return questions.delivery_counts(read_stored(spark, data_dir, ORDERS))


def group_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average product price per category."""
    return questions.average_prices(read_stored(spark, data_dir, PRODUCTS))


def group_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum product price per category."""
    return cast_decimals_to_double(
        questions.price_extremes(read_stored(spark, data_dir, PRODUCTS))
    )


def group_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories whose average product price is above 2000."""
    return questions.categories_above_avg_price(read_stored(spark, data_dir, PRODUCTS))


# Joins


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a matching customer, with the customer's name."""
    customers, orders = _read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    return cast_decimals_to_double(
        questions.orders_of_known_customers(customers, orders)
    )


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with their orders, including customers with no orders."""
    return questions.all_customers_with_orders(
        *_read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with customer names, including orders with no matching customer."""
    return questions.all_orders_with_names(
        *_read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers and orders, keeping unmatched rows from both sides."""
    return questions.all_customers_and_orders(
        *_read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )


def join_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that have a matching order and product, with the product name."""
    orders, items, products = _read_tables(
        spark, data_dir, ORDERS, ORDER_ITEMS, PRODUCTS
    )
    return cast_decimals_to_double(
        questions.items_with_products(orders, items, products)
    )


# Revenue


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose stored total differs from the net total of their items."""
    orders, items = _read_tables(spark, data_dir, ORDERS, ORDER_ITEMS)
    return cast_decimals_to_double(revenue.reconcile_order_totals(orders, items))


def revenue_by_category_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly order count, units and net revenue per category and price tier."""
    orders, items, products = _read_tables(
        spark, data_dir, ORDERS, ORDER_ITEMS, PRODUCTS
    )
    return cast_decimals_to_double(revenue.monthly_revenue(orders, items, products))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products per category by delivered revenue."""
    orders, items, products = _read_tables(
        spark, data_dir, ORDERS, ORDER_ITEMS, PRODUCTS
    )
    return cast_decimals_to_double(revenue.best_sellers(orders, items, products))


def shop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eighteen standard report tables and return their row counts."""
    return report.write_report(
        read_shop(spark, data_dir), scratch_path(spark, "shop-report")
    )


# Audits (read-only)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys across stored rows and pending inserts."""
    return union_all(
        rules.check_primary_key(_read_stored_and_pending(spark, data_dir, spec), spec)
        for spec in SPECS
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer emails across stored rows and pending inserts."""
    return rules.check_unique(
        _read_stored_and_pending(spark, data_dir, CUSTOMERS), CUSTOMERS, "email"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NOT NULL violations in pending inserts after applying defaults."""
    return union_all(
        rules.check_not_null(_read_pending_with_defaults(spark, data_dir, spec), spec)
        for spec in SPECS
    )


def check_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored or pending prices, quantities, stock, totals and discounts out of range."""
    return union_all(
        rules.check_predicates(_read_stored_and_pending(spark, data_dir, spec), spec)
        for spec in SPECS
        if spec.check_faults()
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced customers, orders and products that are neither stored nor pending."""
    dfs = {spec.name: _read_stored_and_pending(spark, data_dir, spec) for spec in SPECS}
    return union_all(
        rules.check_foreign_key(dfs[spec.name], spec, foreign_key, dfs[parent])
        for spec in SPECS
        for foreign_key, parent in spec.references.items()
    )


def check_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each order batch independently against the stored tables and flag violations."""
    batches = OrderBatches.read(spark, data_dir).completed(RUN_DATE)
    validated = validate_batches(read_shop(spark, data_dir), batches)
    return validated.select("batch_id", *VIOLATION_FLAGS, "accepted")


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending insert's resolved value for its table's only column with a default."""
    with_defaults = {
        spec.name: _read_pending_with_defaults(spark, data_dir, spec).select(
            "insert_id",
            *(field.name for field in spec.fields if field.default is not None)
        )
        for spec in SPECS
    }
    return cast_decimals_to_double(union_with_label(with_defaults))


def stamp_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending order's date and whether it was defaulted to the run date."""
    pending = read_pending(spark, data_dir, ORDERS).withColumn(
        "stamped", F.col("order_date").isNull()
    )
    with_dates = tables.stamp_date(pending, RUN_DATE)
    return with_dates.select("insert_id", "order_id", "order_date", "stamped")


def decrement_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock net of pending order items, and whether it would be oversold."""
    products = read_stored(spark, data_dir, PRODUCTS)
    return lower_stock(products, read_pending(spark, data_dir, ORDER_ITEMS)).select(
        "product_id",
        "units_ordered",
        "stock_qty",
        (F.col("stock_qty") < 0).alias("oversold"),
    )


# Writes (applied to copies of the tables)


def table_define(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four tables from their specs, load the stored rows and return column metadata."""
    scratch_folder = TableFolder(spark, scratch_path(spark, "shop"))
    loading.define_tables(scratch_folder)
    appends = {
        spec.name: partial(
            scratch_folder.append, stored_name(spec), read_stored(spark, data_dir, spec)
        )
        for spec in SPECS
    }
    loaded = run_concurrently(spark, appends)
    return union_with_label(
        {name: profiling.column_info(df) for name, df in loaded.items()}
    )


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert pending orders individually, ignoring batches, and return the updated orders table."""
    scratch_folder = _copy_tables(spark, data_dir, CUSTOMERS, ORDERS)
    loading.append_inserts(
        scratch_folder, ORDERS, read_pending(spark, data_dir, ORDERS), RUN_DATE
    )
    return cast_decimals_to_double(read_stored(spark, scratch_folder.root, ORDERS))


def append_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert pending customers and return the outcome of each insert."""
    inserts = _append_to_copy(spark, data_dir, CUSTOMERS)
    return inserts.select("insert_id", "customer_id", "email", "is_premium", "outcome")


def append_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert pending products and return the outcome of each insert."""
    inserts = cast_decimals_to_double(_append_to_copy(spark, data_dir, PRODUCTS))
    return inserts.select(
        "insert_id", "product_id", "unit_price", "stock_qty", "outcome"
    )


def shop_database_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four tables with constraints enforced and return row counts per outcome."""
    return loading.build_database(
        spark, data_dir, scratch_path(spark, "shop"), RUN_DATE
    )


def place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending order batches as transactions and return the outcome of each."""
    return place_pending_orders(
        spark, data_dir, scratch_path(spark, "book"), RUN_DATE
    ).outcomes()


def apply_order_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending order batches and read the accepted orders back from the new table."""
    order_book = OrderBook.open(read_shop(spark, data_dir), scratch_path(spark, "book"))
    batches = OrderBatches.read(spark, data_dir)
    return cast_decimals_to_double(
        order_book.place(batches, RUN_DATE).read_back(batches)
    )


def _read_tables(
    spark: SparkSession, data_dir: str, *specs: rules.TableSpec
) -> list[DataFrame]:
    return [read_stored(spark, data_dir, spec) for spec in specs]


def _read_pending_with_defaults(
    spark: SparkSession, data_dir: str, spec: rules.TableSpec
) -> DataFrame:
    return fill_insert_defaults(read_pending(spark, data_dir, spec), spec, RUN_DATE)


def _read_stored_and_pending(
    spark: SparkSession, data_dir: str, spec: rules.TableSpec
) -> DataFrame:
    pending = _read_pending_with_defaults(spark, data_dir, spec).select(
        *spec.schema.names
    )
    return read_stored(spark, data_dir, spec).unionByName(pending)


def _copy_tables(
    spark: SparkSession, data_dir: str, *specs: rules.TableSpec
) -> TableFolder:
    scratch_folder = TableFolder(spark, scratch_path(spark, "shop"))
    for spec in specs:
        scratch_folder.replace(stored_name(spec), read_stored(spark, data_dir, spec))
    return scratch_folder


def _append_to_copy(
    spark: SparkSession, data_dir: str, spec: rules.TableSpec
) -> DataFrame:
    scratch_folder = _copy_tables(spark, data_dir, spec)
    inserts = read_pending(spark, data_dir, spec)
    validated = loading.append_inserts(scratch_folder, spec, inserts, RUN_DATE)
    return validated.withColumn("outcome", F.coalesce("reason", F.lit("inserted")))
