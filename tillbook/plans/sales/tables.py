"""Split the export into customers, products and order lines.

Each table is deduplicated on all of its columns, so ids are not unique: a customer has one row per
address, and a product one per name. `audit_fanout` reports the resulting join fan-out.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.operators.cleaning import drop_duplicate_rows
from tillbook.operators.reports import row_counts, union_with_label, union_all
from tillbook.plans.sales.export import scan_by_header
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import TableFolder

CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "segment",
    "city",
    "state",
    "region",
)
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "sub_category")
LINE_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "product_id",
    "sales",
    "quantity",
    "discount",
    "profit",
)


class SalesTables(NamedTuple):
    """The stored sales tables. `orders` has one row per order line."""

    staging: DataFrame
    customers: DataFrame
    products: DataFrame
    orders: DataFrame


def customers_of(export: DataFrame) -> DataFrame:
    """Return one row per distinct customer id, name, segment and address."""
    return drop_duplicate_rows(export.select(*CUSTOMER_COLUMNS))


def products_of(export: DataFrame) -> DataFrame:
    """Return one row per distinct product id, name, category and sub-category."""
    return drop_duplicate_rows(export.select(*PRODUCT_COLUMNS))


def lines_of(export: DataFrame) -> DataFrame:
    """Return the deduplicated order lines."""
    return drop_duplicate_rows(export.select(*LINE_COLUMNS))


_DERIVATIONS = {"customers": customers_of, "products": products_of, "orders": lines_of}


def write_staging_table(folder: TableFolder, export: DataFrame) -> DataFrame:
    """Overwrite the staging table with all rows of the export."""
    return folder.replace("staging", export)


def derive_table(folder: TableFolder, name: str, export: DataFrame) -> DataFrame:
    """Create the customers, products or orders table from the export, unless it exists."""
    return folder.create_if_absent(name, _DERIVATIONS[name](export))


def derive_tables(folder: TableFolder, export: DataFrame) -> dict[str, DataFrame]:
    """Create any missing or partially written derived tables, and return all three."""
    tasks = {name: partial(derive_table, folder, name, export) for name in _DERIVATIONS}
    return run_concurrently(folder.spark, tasks)


def load_tables(folder: TableFolder, export: DataFrame) -> SalesTables:
    """Stage the export and derive the missing tables from it. Complete tables are unchanged."""
    staging = write_staging_table(folder, export)
    return SalesTables(staging, **derive_tables(folder, staging))


def load_files(folder: TableFolder, csv_dir: str) -> SalesTables:
    """Run `load_tables` on CSV files that may differ in column order or have extra columns.

    Staging keeps the extra columns, which are null for files that lack them. A file missing a
    required export column raises ValueError before any table is modified. The `quarantine` table
    is overwritten with the records that have more fields than their file's header.
    """
    with scratch_scope(folder.spark):
        scan = scan_by_header(folder.spark, csv_dir)
        tasks = {
            "tables": partial(load_tables, folder, scan.rows),
            "quarantine": partial(folder.replace, "quarantine", scan.rejected),
        }
        return run_concurrently(folder.spark, tasks)["tables"]


def load_sequentially(folder: TableFolder, exports: Iterable[DataFrame]) -> DataFrame:
    """Load the exports in order and return each table's n_rows after each run_no (1-based)."""
    # Materialize the counts immediately, because the next run overwrites the staging table.
    return union_all(
        materialize(
            row_counts(load_tables(folder, export)._asdict()), "row-counts"
        ).select(F.lit(run_no).cast("bigint").alias("run_no"), "*")
        for run_no, export in enumerate(exports, start=1)
    )


def audit_fanout(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Report duplicate dimension keys with their true_sales and joined_sales after join fan-out."""
    join_keys = ["table_name", "key_value"]
    dimension_ids = {
        "customers": customers.select("customer_id"),
        "products": products.select("product_id"),
    }
    variant_counts = (
        union_with_label(
            {name: df.toDF("key_value") for name, df in dimension_ids.items()}
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_variants"))
    )
    sales = (
        lines.withColumnsRenamed({"customer_id": "customers", "product_id": "products"})
        .unpivot("sales", list(dimension_ids), *join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_lines"), F.sum("sales").alias("true_sales"))
    )
    return (
        variant_counts.filter(F.col("n_variants") > 1)
        .join(sales, join_keys)
        .withColumn("joined_sales", F.col("true_sales") * F.col("n_variants"))
    )
