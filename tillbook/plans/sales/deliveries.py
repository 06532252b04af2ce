"""Upsert a delivery (a batch of new, late-arriving and corrected lines) into the order lines table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.operators.joins import flag_matches, upsert
from tillbook.operators.ordering import first_per_key
from tillbook.plans.sales import export
from tillbook.plans.sales.tables import LINE_COLUMNS
from tillbook.sources.csv import POSITION, RECORD
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.scratch import materialize


def open_lines_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Open the order lines table that deliveries are merged into."""
    return KeyedTable(spark, table_dir, "lines", key=["row_id"])


def merge_delivery(table: KeyedTable, csv_dir: str, quarantine_dir: str) -> DataFrame:
    """Upsert a delivery's lines by row_id, in a single commit that writes only the incoming lines.

    Files are ordered by name, and the last record for each Row ID replaces all existing lines with
    that id. Records with too many fields or no Row ID are appended in raw form to the table at
    `quarantine_dir` before the commit. The merge is idempotent: rerunning a delivery, even after an
    interruption, gives the same lines and does not quarantine any record twice.

    Returns the lines after the merge, each with its merge_action: kept, updated or inserted.
    """
    changes = read_latest_records(table.spark, csv_dir, quarantine_dir, LINE_COLUMNS)
    existing_lines = table.read() if table.exists() else changes.limit(0)
    table.upsert(changes)

    matched_keys = (
        existing_lines.select("row_id").distinct().join(changes, "row_id", "left_semi")
    )
    merge_action = F.when(F.col("was_stored"), "updated").otherwise("inserted")
    changes_with_action = flag_matches(
        changes, matched_keys, "row_id", "was_stored"
    ).select(*LINE_COLUMNS, merge_action.alias("merge_action"))
    return upsert(
        existing_lines.withColumn("merge_action", F.lit("kept")),
        changes_with_action,
        table.key,
    )


def read_latest_records(
    spark: SparkSession, csv_dir: str, quarantine_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from a delivery's latest record per Row ID, materialized in scratch space.

    Records with too many fields or no Row ID are added to the quarantine unless already present.
    """
    scan = export.scan_files(spark, csv_dir, with_source=True)
    has_id = F.col("row_id").isNotNull()
    valid_records = scan.rows.filter(has_id).select(*columns, POSITION)
    latest_records = first_per_key(valid_records, ["row_id"], [F.desc(POSITION)]).drop(
        POSITION
    )
    missing_id_records = scan.rows.filter(~has_id).select(
        f"{POSITION}.file", RECORD, F.lit("no_row_id")
    )
    scan = scan._replace(rejected=scan.rejected.union(missing_id_records))
    tasks = {
        "latest": partial(materialize, latest_records, "delivered-lines"),
        "quarantine": partial(scan.quarantine, quarantine_dir),
    }
    return run_concurrently(spark, tasks)["latest"]
