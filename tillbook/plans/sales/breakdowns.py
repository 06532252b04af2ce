"""Sales by category, region and segment.

These aggregations read the denormalized export: order lines have no region or category column, and
joining to the dimension tables by id would fan out rows. Exact duplicate rows are counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import mean, safe_divide
from tillbook.operators.averages import exceeds_mean
from tillbook.operators.cleaning import drop_duplicate_rows
from tillbook.operators.joins import join_per_key
from tillbook.operators.sketches import estimate_distinct
from tillbook.plans.sales.customers import (
    CUSTOMER_ID,
    aggregate_customer_metrics,
    drop_null_customer_ids,
)

# Negative margin-to-discount slopes closer to zero than this are treated as flat.
_FLAT_SLOPE_THRESHOLD = -0.000001


def category_summary(export: DataFrame) -> DataFrame:
    """Aggregate sales, profit and distinct order count by category."""
    return (
        drop_duplicate_rows(export)
        .groupBy("category")
        .agg(
            F.sum("sales").alias("total_sales"),
            F.sum("profit").alias("total_profit"),
            F.count_distinct("order_id").alias("total_orders"),
        )
    )


def above_average_by_category(export: DataFrame) -> DataFrame:
    """Aggregate line count and sales by category for lines with sales above the overall mean."""
    deduplicated = drop_duplicate_rows(export)
    return (
        deduplicated.filter(exceeds_mean(deduplicated, "sales"))
        .groupBy("category")
        .agg(F.count("*").alias("n_lines"), F.sum("sales").alias("total_sales"))
    )


def regional_margin(export: DataFrame) -> DataFrame:
    """Aggregate sales, profit and margin (profit / sales) by region."""
    return (
        drop_duplicate_rows(export)
        .groupBy("region")
        .agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))
        .withColumn("margin", safe_divide(F.col("total_profit"), F.col("total_sales")))
    )


def discount_vs_profit(export: DataFrame) -> DataFrame:
    """Aggregate mean discount and total profit by sub-category."""
    return (
        drop_duplicate_rows(export)
        .groupBy("sub_category")
        .agg(
            mean("discount").alias("avg_discount"),
            F.sum("profit").alias("total_profit"),
        )
    )


def fit_margin_to_discount(export: DataFrame) -> DataFrame:
    """Fit a linear regression of margin on discount per sub-category and find the break-even discount.

    The least-squares fit uses aggregate functions, so no group is collected. The coefficients are
    null for a group with one distinct discount, and break_even_discount is null unless the margin
    decreases as the discount increases.
    """
    valid_rows = export.filter(F.col("sales") > 0).dropna(subset=["discount", "profit"])
    margin = safe_divide(F.col("profit"), F.col("sales"))
    discount = F.col("discount").cast("double")
    discount_varies = F.min("discount") < F.max("discount")
    coefficients = (
        drop_duplicate_rows(valid_rows)
        .groupBy("sub_category")
        .agg(
            F.count("*").alias("n_lines"),
            F.when(discount_varies, F.regr_slope(margin, discount)).alias("slope"),
            F.when(discount_varies, F.regr_intercept(margin, discount)).alias(
                "intercept"
            ),
        )
    )
    break_even = F.when(
        F.col("slope") < _FLAT_SLOPE_THRESHOLD, -F.col("intercept") / F.col("slope")
    )
    return coefficients.withColumn("break_even_discount", break_even)


def retention_by_segment(export: DataFrame) -> DataFrame:
    """Return the count and share of single-order customers by segment and region.

    A customer's orders are counted across all segments and regions.
    """
    valid_rows = drop_null_customer_ids(export)
    customer_segments = valid_rows.select("segment", "region", CUSTOMER_ID).distinct()
    n_customers = F.count("*")
    n_single_order = F.count_if(F.col("total_orders") == 1)
    return (
        join_per_key(
            customer_segments, aggregate_customer_metrics(valid_rows), CUSTOMER_ID
        )
        .groupBy("segment", "region")
        .agg(
            n_customers.alias("n_customers"),
            n_single_order.alias("n_single_order"),
            safe_divide(n_single_order, n_customers).alias("single_share"),
        )
    )


def approx_order_and_customer_counts(export: DataFrame) -> DataFrame:
    """Estimate distinct order and customer counts by region and category in a single pass."""
    group_columns = ["region", "category"]
    estimates = F.col("approx_distinct")
    return estimate_distinct(
        export, ["order_id", CUSTOMER_ID], by=group_columns
    ).select(
        *group_columns,
        estimates[0].alias("approx_orders"),
        estimates[1].alias("approx_customers")
    )
