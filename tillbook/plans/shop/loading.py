"""Load rows into the shop's tables, enforcing their constraints.

Rejected rows are written alongside the tables, to `rejected_<name>`, with their `reason`.
"""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.functions.columns import serialize_row
from tillbook.operators.inserts import find_rejected_inserts
from tillbook.operators.joins import filter_by_keys
from tillbook.operators.reports import union_with_label, union_all
from tillbook.operators.rules import TableSpec
from tillbook.plans.shop.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SPECS,
    fill_insert_defaults,
    read_stored,
    read_pending,
    rejected_name,
    stored_name,
)
from tillbook.sources import files
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import TableFolder, append_missing

# Dependency order: the tables in each stage reference only tables from earlier stages.
_LOAD_STAGES = ((CUSTOMERS, PRODUCTS), (ORDERS,), (ORDER_ITEMS,))

# Subtracted from the ids of stored rows so that they sort before every 64-bit insert_id.
_STORED_SEQUENCE_OFFSET = Decimal(2**64)


def define_tables(shop: TableFolder) -> None:
    """Drop the four tables if they exist and recreate them empty with their declared schemas."""
    tasks = {
        spec.name: partial(shop.define, stored_name(spec), spec.schema)
        for spec in SPECS
    }
    run_concurrently(shop.spark, tasks)


def append_inserts(
    shop: TableFolder, spec: TableSpec, inserts: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Append pending inserts to a stored table as if applied sequentially in `insert_id` order.

    Rejections are logged first, keyed by a digest of the inserts. This makes retries idempotent,
    e.g. after an interruption: outcomes stay the same, and only missing rows are written.

    Returns the inserts with defaults filled in and a rejection `reason`, null for accepted rows.
    """
    rejection_log = TableFolder(shop.spark, f"{shop.root}/_refusals")
    idempotency_key = f"{spec.name}-{_digest(inserts)}"
    stored = shop.read(stored_name(spec), spec.schema)
    if is_retry := rejection_log.is_complete(idempotency_key):
        rejections = rejection_log.read(idempotency_key)
    else:
        parents = {
            parent.name: shop.read(stored_name(parent), parent.schema)
            for parent in SPECS
            if parent.name in spec.references.values()
        }
        with_defaults = fill_insert_defaults(inserts, spec, run_date)
        rejections = find_rejected_inserts(
            with_defaults, spec, "insert_id", stored, parents
        )
        rejections = rejection_log.replace(idempotency_key, rejections)

    raw_with_reasons = materialize(
        inserts.join(rejections, "insert_id", "left"), f"{spec.name}-inserts"
    )
    validated = fill_insert_defaults(raw_with_reasons, spec, run_date)
    accepted = _filter_accepted(validated)
    key = spec.primary_key
    if is_retry:
        accepted = accepted.join(
            filter_by_keys(stored, accepted, key), key, "left_anti"
        )
    rejected_path = shop.path(rejected_name(spec))
    writes = {
        "table": partial(shop.append, stored_name(spec), accepted, spec.schema),
        "rejected": partial(
            append_missing,
            rejected_path,
            _filter_rejected(raw_with_reasons),
            "insert_id",
        ),
    }
    run_concurrently(shop.spark, writes)
    return validated


def build_database(
    spark: SparkSession, input_dir: str, target_dir: str, run_date: date | None = None
) -> DataFrame:
    """Rebuild the four tables in `target_dir` from a shop directory's rows and pending inserts.

    All rows, including previously stored ones, must satisfy every constraint. A rerun starts from
    scratch, so it produces the same tables regardless of where an earlier run was interrupted.
    Returns (table_name, outcome, n_rows), which is also written to `load_summary`.
    """
    files.require_outside(spark, input_dir, target_dir)
    target = TableFolder(spark, target_dir)
    validated_tables = {}

    def validate_table(spec: TableSpec) -> None:
        validated_tables[spec.name] = _validate_rows(
            _read_with_sequence(spark, input_dir, spec, run_date),
            spec,
            validated_tables,
        )

    with scratch_scope(spark):
        # Validate each stage while the previous one is being written.
        writes = {"tables": partial(define_tables, target)}
        for stage in _LOAD_STAGES:
            run_concurrently(
                spark,
                writes | {spec.name: partial(validate_table, spec) for spec in stage},
            )
            writes = {}
            for spec in stage:
                accepted_table, rejected_table, rows = (
                    stored_name(spec),
                    rejected_name(spec),
                    validated_tables[spec.name],
                )
                writes[accepted_table] = partial(
                    target.append, accepted_table, _filter_accepted(rows), spec.schema
                )
                writes[rejected_table] = partial(
                    target.replace, rejected_table, _filter_rejected(rows)
                )
        summary = (
            union_with_label(
                {name: rows.select("reason") for name, rows in validated_tables.items()}
            )
            .groupBy(
                "table_name", F.coalesce("reason", F.lit("loaded")).alias("outcome")
            )
            .agg(F.count("*").alias("n_rows"))
        )
        writes["summary"] = partial(target.replace, "load_summary", summary)
        return run_concurrently(spark, writes)["summary"]


def _validate_rows(
    rows: DataFrame, spec: TableSpec, validated_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate rows for an empty table and materialize them with their rejection `reason`.

    Foreign keys are checked against the accepted parent rows in `validated_tables`.
    """
    parents = {
        name: _filter_accepted(validated_tables[name])
        for name in spec.references.values()
    }
    rejections = find_rejected_inserts(rows, spec, "turn", parents=parents)
    return materialize(
        rows.join(rejections, "turn", "left").drop("turn"), f"{spec.name}-judged"
    )


def _read_with_sequence(
    spark: SparkSession, input_dir: str, spec: TableSpec, run_date: date | None
) -> DataFrame:
    """Read rows with sequence number `turn`: stored rows by id, then pending rows by insert_id."""
    stored = read_stored(spark, input_dir, spec)
    pending = fill_insert_defaults(read_pending(spark, input_dir, spec), spec, run_date)
    stored = stored.withColumn(
        "turn", F.col(spec.primary_key) - _STORED_SEQUENCE_OFFSET
    )
    return union_all([stored, pending.withColumn("turn", F.col("insert_id"))])


def _digest(rows: DataFrame) -> str:
    """Return an order-independent content hash of the rows."""
    hashes = F.xxhash64(serialize_row(rows.columns)).cast("decimal(28)")
    n_rows, hash_sum = rows.agg(F.count("*"), F.sum(hashes)).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"


def _filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.isnull("reason"))


def _filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.isnotnull("reason"))
