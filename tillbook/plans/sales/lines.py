"""Line-level and order-level sales analyses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import mean_to_cents, round_to_cents
from tillbook.functions.parsing import parse_month_day_year
from tillbook.operators.averages import exceeds_mean
from tillbook.operators.joins import join_per_key
from tillbook.operators.ordering import top_k, with_row_numbers
from tillbook.plans.sales.customers import CUSTOMER_ID, drop_null_customer_ids
from tillbook.sources.scratch import materialize

LINE_NUMBER = "sales_rank_per_customer"


def average_sale(lines: DataFrame) -> DataFrame:
    """Return a single row with `avg`, the mean sales per line rounded to cents."""
    return lines.agg(mean_to_cents("sales").alias("avg"))


def top_above_average(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` lines with above-average sales."""
    id_columns = ["order_id", CUSTOMER_ID, "product_id"]
    above_average = lines.filter(exceeds_mean(lines, "sales")).select(
        *id_columns, round_to_cents("sales").alias("sales")
    )
    return top_k(above_average, [F.desc("sales"), *id_columns], k)


def top_customer_maxima(
    lines: DataFrame, figures: DataFrame, customers: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` lines whose sales equal their customer's maximum, repeated per customer row.

    At most `k` customers, `k` lines and `k` customer rows can appear in the result. All three are
    limited first, so the join yields at most `k` * `k` rows regardless of tied lines or addresses.
    """
    sort_order = [F.desc("max_order_sales"), CUSTOMER_ID]
    max_sales = (
        figures.filter(F.col("max_sale").isNotNull())
        .join(customers.select(CUSTOMER_ID).distinct(), CUSTOMER_ID)
        .select(
            CUSTOMER_ID,
            F.col("max_sale").alias("sales"),
            round_to_cents("max_sale").alias("max_order_sales"),
        )
    )
    top_customers = F.broadcast(top_k(max_sales, sort_order, k))
    names = customers.join(top_customers, CUSTOMER_ID).select(
        CUSTOMER_ID, "customer_name", "max_order_sales"
    )
    max_sale_lines = lines.join(
        top_customers, [CUSTOMER_ID, "sales"], "left_semi"
    ).select(CUSTOMER_ID, "order_id", round_to_cents("sales").alias("max_order_sales"))
    joined = top_k(names, [*sort_order, "customer_name"], k).join(
        top_k(max_sale_lines, [*sort_order, "order_id"], k),
        [CUSTOMER_ID, "max_order_sales"],
    )
    candidates = joined.select(
        CUSTOMER_ID, "customer_name", "order_id", "max_order_sales"
    )
    return top_k(candidates, [*sort_order, "customer_name", "order_id"], k)


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign row numbers to each customer's lines, ordered by unrounded sales descending."""
    projected = lines.select(CUSTOMER_ID, "order_id", "row_id", "sales")
    return _format_numbered_lines(
        with_row_numbers(projected, LINE_NUMBER, _sales_desc_order(), per=[CUSTOMER_ID])
    )


def preview_numbered_lines(lines: DataFrame, n: int = 15) -> DataFrame:
    """Return the first `n` rows of `number_lines` by customer and row number, without numbering the rest."""
    customer_window = Window.partitionBy(CUSTOMER_ID).orderBy(*_sales_desc_order())
    preview_lines = top_k(lines, [CUSTOMER_ID, *_sales_desc_order()], n)
    numbered_lines = preview_lines.withColumn(
        LINE_NUMBER, F.row_number().over(customer_window).cast("bigint")
    )
    return _format_numbered_lines(numbered_lines).orderBy(CUSTOMER_ID, LINE_NUMBER)


def largest_orders_per_customer(lines: DataFrame) -> DataFrame:
    """Return each customer's largest order by total sales, including ties.

    Joins on the maximum to avoid skew: a window would send all of a customer's ties to one task.
    """
    orders = (
        drop_null_customer_ids(lines)
        .filter(F.col("order_id").isNotNull())
        .groupBy(CUSTOMER_ID, "order_id")
        .agg(F.sum("sales").alias("order_sales"), F.count("*").alias("n_lines"))
        .filter(F.col("order_sales").isNotNull())
    )
    orders = materialize(orders, "order-totals")
    max_order_sales = orders.groupBy(CUSTOMER_ID).agg(
        F.max("order_sales").alias("order_sales")
    )
    return join_per_key(
        orders, max_order_sales, [CUSTOMER_ID, "order_sales"], "left_semi"
    )


def running_daily_sales(
    lines: DataFrame, parse_date: Callable[[Column], Column] = parse_month_day_year
) -> DataFrame:
    """Return daily sales and their running total, excluding lines without a valid order date."""
    # Pre-aggregate by the raw date so that parsing runs once per distinct string, not once per line.
    daily_totals = (
        lines.groupBy("order_date")
        .agg(F.sum("sales").alias("sales"))
        .groupBy(parse_date(F.col("order_date")).alias("order_date"))
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("daily_sales"))
        .filter(F.col("order_date").isNotNull())
    )
    # An unpartitioned window is safe here: it has one row per day, regardless of the line count.
    running_total = F.sum("daily_sales").over(Window.orderBy("order_date"))
    return daily_totals.withColumn("cumulative_sales", running_total).orderBy(
        "order_date"
    )


def _sales_desc_order() -> list[Column]:
    return [F.desc("sales"), F.asc("row_id"), F.asc("order_id")]


def _format_numbered_lines(numbered_lines: DataFrame) -> DataFrame:
    return numbered_lines.select(
        CUSTOMER_ID, "order_id", round_to_cents("sales").alias("sales"), LINE_NUMBER
    )
