"""Incrementally refresh the customers, products, order lines and ranking tables from deliveries.

The four tables share one commit history, so readers always see a consistent snapshot: the ranking
matches the stored lines, and no line is visible before its customer and product.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.joins import find_new_rows, upsert
from tillbook.plans.sales import export
from tillbook.plans.sales.customers import (
    CUSTOMER_ID,
    aggregate_customer_metrics,
    ranking_by_id,
)
from tillbook.plans.sales.deliveries import read_latest_records, open_lines_table
from tillbook.plans.sales.tables import (
    LINE_COLUMNS,
    customers_of,
    lines_of,
    products_of,
)
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.versions import Change, Version

_DIMENSIONS = {"customers": customers_of, "products": products_of}
_RANKING = "ranking"


@dataclass(frozen=True)
class SalesStore:
    """Versioned store for the `customers`, `products`, `lines` and `ranking` tables in `root`."""

    spark: SparkSession
    root: str

    def create_if_absent(self, export_df: DataFrame) -> None:
        """Create any missing tables from a denormalized export, ranking on the stored lines."""
        version = Version.latest(self.spark, self.root)
        lines_table = open_lines_table(self.spark, self.root)
        builders = {**_DIMENSIONS, lines_table.name: lines_of}
        missing_tables = {
            name: build(export_df)
            for name, build in builders.items()
            if name not in version
        }
        with scratch_scope(self.spark):
            if _RANKING not in version:
                lines = (
                    missing_tables[lines_table.name]
                    if lines_table.name in missing_tables
                    else lines_table.read(version)
                )
                missing_tables[_RANKING] = ranking_by_id(
                    aggregate_customer_metrics(lines)
                )
            if missing_tables:
                version.commit(Change(missing_tables))

    def tables(self) -> dict[str, DataFrame]:
        """Return all four tables as of the latest commit."""
        version = Version.latest(self.spark, self.root)
        lines_table = open_lines_table(self.spark, self.root)
        unkeyed_tables = {name: version.read(name) for name in (*_DIMENSIONS, _RANKING)}
        return {**unkeyed_tables, lines_table.name: lines_table.read(version)}

    def refresh(self, csv_dir: str, quarantine_dir: str) -> DataFrame:
        """Ingest a delivery's CSV files in a single commit.

        Upserts the latest record for each Row ID into the lines table, as in `merge_delivery`, and
        appends its customer and product rows if they are new. Only the ranking is fully rewritten.
        Reruns are idempotent for both the tables and the quarantine, even after an interruption.

        Returns each customer_id's old_sales, new_sales, old_rank and new_rank.
        """
        old_version = Version.latest(self.spark, self.root)
        lines_table = open_lines_table(self.spark, self.root)
        old_ranking = old_version.read(_RANKING)
        with scratch_scope(self.spark):
            latest_records = read_latest_records(
                self.spark, csv_dir, quarantine_dir, export.SCHEMA.names
            )
            line_updates = latest_records.select(*LINE_COLUMNS)
            new_dimension_rows = {
                name: find_new_rows(old_version.read(name), build(latest_records))
                for name, build in _DIMENSIONS.items()
            }
            metrics = aggregate_customer_metrics(
                upsert(lines_table.read(old_version), line_updates, lines_table.key)
            )
            new_version = old_version.commit(
                lines_table.plan_upsert(old_version, line_updates),
                Change(new_dimension_rows),
                Change({_RANKING: ranking_by_id(metrics)}, clear=[_RANKING]),
            )
        return compare_rankings(old_ranking, new_version.read(_RANKING))


def compare_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two `ranking_by_id` results with a full outer join on customer id.

    An id missing from one side gets null sales there and ties for last with other null-sales ids.
    """
    old = old.toDF(CUSTOMER_ID, "old_sales", "old_rank")
    new = new.toDF(CUSTOMER_ID, "new_sales", "new_rank")
    last_ranks = {
        "old_rank": old.dropna(subset="old_sales").count() + 1,
        "new_rank": new.dropna(subset="new_sales").count() + 1,
    }
    joined = old.join(new, CUSTOMER_ID, "full").fillna(last_ranks)
    return joined.select(CUSTOMER_ID, "old_sales", "new_sales", "old_rank", "new_rank")
