"""Tests for appending to the shop tables and rebuilding them from scratch."""

from collections import Counter
from contextlib import suppress
from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest

from tests import one_by_one
from tests.made_up_tables import write_tables
from tests.support import create_df, sort_rows, collect_sorted
from tillbook.operators.inserts import find_rejected_inserts
from tillbook.plans.shop import loading, queries
from tillbook.plans.shop.tables import (
    CUSTOMERS,
    PRODUCTS,
    SPECS,
    read_stored,
    read_pending,
    pending_schema,
)
from tillbook.sources.tables import TableFolder


def make_customer_row(customer_id, email):
    # Synthetic customer data.
    return (customer_id, "Ada", "Rao", email, "Pune", "Goa", date(2024, 1, 1), None)


def test_append_customers_matches_sequential_inserts(spark, data_dir):
    reference_db = one_by_one.load_reference_database(data_dir)
    expected = [
        (row["insert_id"], row["customer_id"], row["email"], row["is_premium"])
        + (reference_db.insert("customers", row) or "inserted",)
        for row in one_by_one.read(data_dir, "new_customers")
    ]
    assert collect_sorted(queries.append_customers(spark, data_dir)) == expected


def test_append_products_matches_sequential_inserts(spark, data_dir):
    reference_db = one_by_one.load_reference_database(data_dir)
    expected = [
        (
            row["insert_id"],
            row["product_id"],
            row["unit_price"] and float(row["unit_price"]),
        )
        + (row["stock_qty"], reference_db.insert("products", row) or "inserted")
        for row in one_by_one.read(data_dir, "new_products")
    ]
    assert collect_sorted(queries.append_products(spark, data_dir)) == expected


def test_rejection_reasons_match_when_conflicts_exceed_replay_limit(spark, awkward_dir):
    reference_db = one_by_one.load_reference_database(awkward_dir)
    pending_rows = one_by_one.read(awkward_dir, "new_customers")
    stored_df = read_stored(spark, awkward_dir, CUSTOMERS)
    inserts_df = read_pending(spark, awkward_dir, CUSTOMERS)

    rejected_df = find_rejected_inserts(
        inserts_df, CUSTOMERS, "insert_id", stored_df, replay_limit=10
    )

    expected = [
        (row["insert_id"], reference_db.insert("customers", row))
        for row in pending_rows
    ]
    assert collect_sorted(rejected_df) == [
        (insert_id, reason) for insert_id, reason in expected if reason
    ]


@pytest.mark.parametrize(
    "stopped", [None, (loading, "append_missing"), (TableFolder, "append")]
)
def test_rejected_customer_reserves_no_keys_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch, stopped
):
    shop = TableFolder(spark, str(tmp_path))
    shop.replace(
        "shop_customers",
        create_df(spark, CUSTOMERS.schema, [make_customer_row(1, "a")]),
    )
    pending_keys = [
        (2, "a"),
        (2, "b"),
        (2, "c"),
        (3, "c"),
        (1, "b"),
        (4, None),
        (4, ""),
    ]
    inserts = [
        (insert_id, *make_customer_row(*keys), False)
        for insert_id, keys in enumerate(pending_keys)
    ]
    inserts = create_df(spark, pending_schema(CUSTOMERS), inserts)

    with monkeypatch.context() as patch, suppress(InterruptedError):
        if stopped:
            patch.setattr(*stopped, Mock(side_effect=InterruptedError))
        loading.append_inserts(shop, CUSTOMERS, inserts)
    loading.append_inserts(shop, CUSTOMERS, inserts)

    stored_df = shop.read("shop_customers").select("customer_id", "email")
    assert collect_sorted(stored_df) == [(1, "a"), (2, "b"), (3, "c"), (4, "")]
    rejected_df = shop.read("rejected_customers").select("insert_id", "reason")
    assert collect_sorted(rejected_df) == [
        (0, "unique"),
        (2, "primary_key"),
        (4, "primary_key"),
        (5, "not_null"),
    ]


def test_build_discards_stale_rows_and_matches_sequential_inserts(
    spark, data_dir, tmp_path
):
    reference_db = one_by_one.ReferenceDatabase()
    outcome_counts = Counter()
    for table in one_by_one.PRIMARY_KEYS:
        for source in "shop", "new":
            for row in one_by_one.read(data_dir, f"{source}_{table}"):
                outcome_counts[table, reference_db.insert(table, row) or "loaded"] += 1
    target = TableFolder(spark, str(tmp_path))
    stale_row = (-5, "From a stopped run", "Garden", "Acme", Decimal(1), 1)
    target.replace("shop_products", create_df(spark, PRODUCTS.schema, [stale_row]))

    summary_df = loading.build_database(
        spark, data_dir, target.root, one_by_one.RUN_DATE
    )

    assert collect_sorted(summary_df) == sort_rows(
        (*key, n_rows) for key, n_rows in outcome_counts.items()
    )
    for spec in SPECS:
        assert target.read(f"shop_{spec.name}").schema == spec.schema
        expected = reference_db.rows(spec.name, spec.schema.names)
        assert collect_sorted(read_stored(spark, target.root, spec)) == sort_rows(
            expected
        )


def test_stored_rows_take_precedence_when_ids_span_int64_range(spark, tmp_path):
    min_id, max_id = -(2**63), 2**63 - 1
    tables = {
        "shop_customers": [
            make_customer_row(max_id, "a"),
            make_customer_row(min_id, "a"),
            make_customer_row(max_id - 1, "b"),
        ],
        "new_customers": [
            (min_id, *make_customer_row(1, "b"), False),
            (max_id, *make_customer_row(max_id, "c"), False),
        ],
    }
    loading.build_database(
        spark, write_tables(tmp_path / "in", tables), str(tmp_path / "out")
    )
    loaded_df = read_stored(spark, str(tmp_path / "out"), CUSTOMERS).select(
        "customer_id", "email"
    )
    assert collect_sorted(loaded_df) == [
        (min_id, "a"),
        (max_id - 1, "b"),
        (max_id, "c"),
    ]


def test_build_refuses_to_overwrite_its_input(spark, tmp_path):
    input_dir = write_tables(tmp_path, {"shop_customers": [make_customer_row(1, "a")]})
    with pytest.raises(ValueError, match="must lie outside"):
        loading.build_database(spark, input_dir, f"file://{input_dir}/")
    assert read_stored(spark, input_dir, CUSTOMERS).count() == 1


def test_defined_tables_have_declared_columns(spark, awkward_dir):
    expected = []
    for spec in SPECS:
        rows = one_by_one.read(awkward_dir, f"shop_{spec.name}")
        for field in spec.fields:
            n_non_null = sum(row[field.name] is not None for row in rows)
            data_type = field.data_type.simpleString()
            expected.append((spec.name, field.name, data_type, n_non_null, len(rows)))
    assert collect_sorted(queries.table_define(spark, awkward_dir)) == sort_rows(
        expected
    )
