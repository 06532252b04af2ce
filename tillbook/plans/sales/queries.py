"""Predefined queries over the loaded sales export in `data_dir`. Amounts are returned as doubles.

Queries that write output use scratch space and do not modify `data_dir`.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import round_to_cents
from tillbook.operators import joins, profiling
from tillbook.operators.reports import row_counts, cast_decimals_to_double
from tillbook.plans.sales import breakdowns, customers, lines, tables
from tillbook.plans.sales.export import read_loaded
from tillbook.plans.sales.repeat_purchase import write_predictions
from tillbook.plans.sales.value_groups import cluster_by_value
from tillbook.sources.scratch import scratch_path
from tillbook.sources.tables import TableFolder

logger = logging.getLogger(__name__)

# Inclusive end date of the repeat-purchase model's training data.
CUTOFF = date(2023, 8, 31)


# Tables


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with the export and read it back."""
    return cast_decimals_to_double(
        tables.write_staging_table(
            _create_scratch_folder(spark), read_loaded(spark, data_dir)
        )
    )


def table_create_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the customers, products and orders tables if missing, and return their row counts."""
    return row_counts(
        tables.derive_tables(
            _create_scratch_folder(spark), read_loaded(spark, data_dir)
        )
    )


def normalize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customers table, which has one row per id and address."""
    return tables.derive_table(
        _create_scratch_folder(spark), "customers", read_loaded(spark, data_dir)
    )


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the products table, which has one row per id and name."""
    return tables.derive_table(
        _create_scratch_folder(spark), "products", read_loaded(spark, data_dir)
    )


def normalize_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of distinct order lines."""
    export = read_loaded(spark, data_dir)
    return cast_decimals_to_double(
        tables.derive_table(_create_scratch_folder(spark), "orders", export)
    )


def dimension_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer and product ids and how much join fan-out inflates their sales."""
    export = read_loaded(spark, data_dir)
    dimensions = tables.customers_of(export), tables.products_of(export)
    return cast_decimals_to_double(
        tables.audit_fanout(tables.lines_of(export), *dimensions)
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to identify candidate keys and dimensions."""
    return profiling.approx_distinct_profile(read_loaded(spark, data_dir))


# Order lines


def global_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sales per order line."""
    return cast_decimals_to_double(lines.average_sale(_read_lines(spark, data_dir)))


def round_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each export row's sales and profit to cents, with halves rounded away from zero."""
    amounts = [round_to_cents(name).alias(name) for name in ("sales", "profit")]
    return cast_decimals_to_double(
        read_loaded(spark, data_dir).select("row_id", *amounts)
    )


def rows_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lines with above-average sales."""
    return cast_decimals_to_double(
        lines.top_above_average(_read_lines(spark, data_dir))
    )


def rows_at_group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lines whose sales equal their customer's maximum, repeated per address."""
    metrics_and_customers = _read_metrics_and_customers(spark, data_dir)
    return cast_decimals_to_double(
        lines.top_customer_maxima(_read_lines(spark, data_dir), *metrics_and_customers)
    )


def row_number_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each customer's lines, ordered by sales descending."""
    return cast_decimals_to_double(lines.number_lines(_read_lines(spark, data_dir)))


def row_number_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first fifteen numbered lines, ordered by customer and row number."""
    return cast_decimals_to_double(
        lines.preview_numbered_lines(_read_lines(spark, data_dir))
    )


def customer_best_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's largest order by total sales, including ties."""
    return cast_decimals_to_double(
        lines.largest_orders_per_customer(_read_lines(spark, data_dir))
    )


def running_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales and their running total."""
    return cast_decimals_to_double(
        lines.running_daily_sales(_read_lines(spark, data_dir))
    )


# Customers


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded total sales per customer id."""
    return cast_decimals_to_double(
        _read_customer_metrics(spark, data_dir).select(
            customers.CUSTOMER_ID, "total_sales"
        )
    )


def join_distinct_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer id's total sales to its distinct names, avoiding fan-out by address."""
    metrics, customer_lookup = _read_metrics_and_customers(spark, data_dir)
    totals = metrics.select(customers.CUSTOMER_ID, "total_sales")
    return cast_decimals_to_double(
        joins.join_distinct_lookup(
            totals, customer_lookup, customers.CUSTOMER_ID, ["customer_name"]
        )
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customers with the highest total sales."""
    return cast_decimals_to_double(
        customers.top_customers(*_read_metrics_and_customers(spark, data_dir))
    )


def top_customers_with_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers with segment and profit. Totals are counted once per address."""
    return cast_decimals_to_double(
        customers.top_with_profit(*_read_metrics_and_customers(spark, data_dir))
    )


def bottom_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom five customers by sales. Totals are counted once per address."""
    return cast_decimals_to_double(
        customers.bottom_customers(*_read_metrics_and_customers(spark, data_dir))
    )


def customer_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (customer, region) pairs. Totals are counted once per address in the region."""
    return cast_decimals_to_double(
        customers.regional_summary(*_read_metrics_and_customers(spark, data_dir))
    )


def rank_and_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen customer ids by sales, with rank and dense rank."""
    return cast_decimals_to_double(
        customers.top_ranks(_read_customer_metrics(spark, data_dir))
    )


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by total sales, with one row per address."""
    return cast_decimals_to_double(
        customers.ranking(*_read_metrics_and_customers(spark, data_dir))
    )


def groups_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer ids with above-average total sales."""
    return cast_decimals_to_double(
        customers.top_above_average(_read_customer_metrics(spark, data_dir))
    )


def customers_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with above-average total sales, in descending order."""
    return cast_decimals_to_double(
        customers.all_above_average(*_read_metrics_and_customers(spark, data_dir))
    )


def single_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with exactly one order, sorted by name."""
    return customers.single_order_customers(
        *_read_metrics_and_customers(spark, data_dir)
    )


def customer_max_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's maximum line sales, in descending order."""
    return cast_decimals_to_double(
        customers.highest_sales(*_read_metrics_and_customers(spark, data_dir))
    )


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with totals (no fan-out) and ranks."""
    return cast_decimals_to_double(
        customers.scorecard(*_read_metrics_and_customers(spark, data_dir))
    )


def customer_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's position on the cumulative revenue curve."""
    return cast_decimals_to_double(
        customers.revenue_curve(_read_customer_metrics(spark, data_dir))
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers' share of total sales."""
    return cast_decimals_to_double(
        customers.revenue_concentration(_read_customer_metrics(spark, data_dir))
    )


def approx_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of total sales per customer, for use as loyalty tier thresholds."""
    return customers.spend_percentiles(_read_customer_metrics(spark, data_dir))


# Categories, regions and segments


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit and order count by product category."""
    return cast_decimals_to_double(
        breakdowns.category_summary(read_loaded(spark, data_dir))
    )


def above_average_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines with above-average sales by category."""
    return cast_decimals_to_double(
        breakdowns.above_average_by_category(read_loaded(spark, data_dir))
    )


def discount_vs_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mean discount and total profit by sub-category."""
    return cast_decimals_to_double(
        breakdowns.discount_vs_profit(read_loaded(spark, data_dir))
    )


def regional_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit margin by region."""
    return cast_decimals_to_double(
        breakdowns.regional_margin(read_loaded(spark, data_dir))
    )


def retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of single-order customers by segment and region."""
    return breakdowns.retention_by_segment(read_loaded(spark, data_dir))


def approx_orders_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts by region and category."""
    return breakdowns.approx_order_and_customer_counts(read_loaded(spark, data_dir))


# Models


def discount_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of margin on discount per sub-category and find the break-even discount."""
    return breakdowns.fit_margin_to_discount(read_loaded(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering in the year after the cutoff.

    Writes the predictions and their evaluation metrics to scratch space.
    """
    output = _create_scratch_folder(spark)
    predictions, evaluation_metrics = write_predictions(
        read_loaded(spark, data_dir), CUTOFF, output
    )
    logger.info(
        "%s holds %s", output.path("quality"), evaluation_metrics.first().asDict()
    )
    return predictions


def repeat_purchase_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the repeat-purchase model's ranking and calibration on the year after the cutoff."""
    return write_predictions(
        read_loaded(spark, data_dir), CUTOFF, _create_scratch_folder(spark)
    ).quality


def customer_value_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four groups by order count, spend and discount."""
    return cluster_by_value(_read_customer_metrics(spark, data_dir))


def _create_scratch_folder(spark: SparkSession) -> TableFolder:
    return TableFolder(spark, scratch_path(spark, "sales"))


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.lines_of(read_loaded(spark, data_dir))


def _read_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.aggregate_customer_metrics(_read_lines(spark, data_dir))


def _read_metrics_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    export = read_loaded(spark, data_dir)
    return customers.aggregate_customer_metrics(
        tables.lines_of(export)
    ), tables.customers_of(export)
