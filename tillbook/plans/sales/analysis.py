"""End-to-end job that loads the sales export's CSV files and writes all customer analyses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.concurrency import run_concurrently
from tillbook.operators.reports import row_counts, cast_decimals_to_double
from tillbook.plans.sales import customers, export, lines
from tillbook.plans.sales.tables import SalesTables, load_tables
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import TableFolder


def analyse_export(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Load the export, write the thirteen analyses, and return the ranking of all customers.

    Writes `tables`, `analyses`, `quarantine` (records with too many fields) and `row_counts` (per
    table) under `output_dir`. A rerun overwrites all of these except the customers, products and
    orders tables, which are rebuilt only if they are missing or partially written.
    """
    output = TableFolder(spark, output_dir)
    with scratch_scope(spark):
        scan = export.scan_files(spark, csv_dir)
        load_tasks = {
            "tables": partial(
                load_tables, TableFolder(spark, f"{output_dir}/tables"), scan.rows
            ),
            "quarantine": partial(output.replace, "quarantine", scan.rejected),
        }
        tables = run_concurrently(spark, load_tasks)["tables"]
    report_tasks = {
        "analyses": partial(
            write_analyses, tables, TableFolder(spark, f"{output_dir}/analyses")
        ),
        "row_counts": partial(
            output.replace, "row_counts", row_counts(tables._asdict())
        ),
    }
    return run_concurrently(spark, report_tasks)["analyses"]["customer_ranking"]


def write_analyses(tables: SalesTables, output: TableFolder) -> dict[str, DataFrame]:
    """Write the thirteen customer analyses, which share one aggregation of the order lines.

    Each table is named after the equivalent standalone query. Returns the written tables by name.
    """
    with scratch_scope(output.spark):
        metrics = materialize(
            customers.aggregate_customer_metrics(tables.orders), "customer-figures"
        )
        metrics_and_customers = (metrics, tables.customers)
        analyses = {
            "customer_ranking": partial(customers.ranking, *metrics_and_customers),
            "rows_above_average": partial(lines.top_above_average, tables.orders),
            "rows_at_group_max": partial(
                lines.top_customer_maxima, tables.orders, *metrics_and_customers
            ),
            "customer_sales_summary": partial(
                customers.regional_summary, *metrics_and_customers
            ),
            "groups_above_average": partial(customers.top_above_average, metrics),
            "rank_and_dense_rank": partial(customers.top_ranks, metrics),
            "row_number_preview": partial(lines.preview_numbered_lines, tables.orders),
            "top_customers_with_profit": partial(
                customers.top_with_profit, *metrics_and_customers
            ),
            "top_customers": partial(customers.top_customers, *metrics_and_customers),
            "bottom_customers": partial(
                customers.bottom_customers, *metrics_and_customers
            ),
            "single_order_customers": partial(
                customers.single_order_customers, *metrics_and_customers
            ),
            "customers_above_average": partial(
                customers.all_above_average, *metrics_and_customers
            ),
            "customer_max_sale": partial(
                customers.highest_sales, *metrics_and_customers
            ),
        }

        def write_analysis(name: str) -> DataFrame:
            return output.replace(name, cast_decimals_to_double(analyses[name]()))

        return run_concurrently(
            output.spark, {name: partial(write_analysis, name) for name in analyses}
        )
