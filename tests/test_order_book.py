"""Test transactional processing of order batches."""

from datetime import date
from decimal import Decimal

import pytest

from tests import one_by_one
from tests.made_up_tables import write_tables
from tests.support import MANY_PARTITIONS, sort_rows, collect_sorted
from tillbook.plans.shop import queries
from tillbook.plans.shop.batches import OrderBatches, resolve_batch_outcomes
from tillbook.plans.shop.order_book import OrderBook, place_pending_orders
from tillbook.plans.shop.tables import SPECS, read_shop
from tillbook.session import settings
from tillbook.sources import files

ONE = Decimal(1)


def create_shop_with_stock(shop_dir, stock, batches):
    """Write a synthetic one-product shop with one order per batch, using the given item quantities."""
    return write_tables(
        shop_dir,
        {
            "shop_customers": [
                (1, "Ada", "Rao", "a", "Pune", "Goa", date(2024, 1, 1), None)
            ],
            "shop_products": [(1, "Lamp", "Home", "Acme", ONE, stock)],
            "new_orders": [
                (batch_id, batch_id, batch_id, 1, None, None, ONE, True)
                for batch_id in batches
            ],
            "new_order_items": [
                (
                    batch_id * 10 + i,
                    batch_id,
                    batch_id * 10 + i,
                    batch_id,
                    1,
                    quantity,
                    ONE,
                    None,
                    True,
                )
                for batch_id, quantities in batches.items()
                for i, quantity in enumerate(quantities)
            ],
        },
    )


def get_stock_quantity(order_book):
    return order_book.shop().products.first().stock_qty


def test_order_book_matches_sequential_reference(spark, data_dir, tmp_path):
    reference_db, outcomes = one_by_one.apply_pending_batches(data_dir)

    order_book = place_pending_orders(
        spark, data_dir, str(tmp_path), one_by_one.RUN_DATE
    )

    assert collect_sorted(order_book.outcomes()) == outcomes
    for spec, table_df in zip(SPECS, order_book.shop()):
        assert collect_sorted(table_df) == sort_rows(
            reference_db.rows(spec.name, spec.schema.names)
        )
    for rejected_df, count_index in zip(order_book.rejected(), (2, 3)):
        expected = [
            (*o[:2], o[count_index])
            for o in outcomes
            if o[1] != "accepted" and o[count_index]
        ]
        assert (
            collect_sorted(rejected_df.groupBy("batch_id", "reason").count())
            == expected
        )


def test_edge_case_batches_cover_all_outcomes(awkward_dir):
    outcomes = {
        outcome for _, outcome, _, _ in one_by_one.apply_pending_batches(awkward_dir)[1]
    }
    assert outcomes == {
        "accepted",
        "not_null",
        "check",
        "primary_key",
        "foreign_key",
        "stock",
    }


def test_outcomes_match_reference_when_conflicts_exceed_replay_limit(
    spark, awkward_dir
):
    batches = OrderBatches.read(spark, awkward_dir).completed(one_by_one.RUN_DATE)
    with settings(spark, MANY_PARTITIONS):
        outcomes = collect_sorted(
            resolve_batch_outcomes(
                read_shop(spark, awkward_dir), batches, replay_limit=20
            )
        )
    assert outcomes == one_by_one.apply_pending_batches(awkward_dir)[1]


def test_accepted_orders_include_defaults_and_run_date(spark, awkward_dir):
    accepted_df = queries.apply_order_batch(spark, awkward_dir)
    orders = one_by_one.apply_pending_batches(awkward_dir)[0].tables["orders"].values()
    new_orders = [
        o | {"total_amount": float(o["total_amount"])}
        for o in orders
        if "batch_id" in o
    ]
    assert collect_sorted(accepted_df) == sort_rows(
        [row[name] for name in accepted_df.columns] for row in new_orders
    )


def test_place_pending_orders_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    shop_dir = create_shop_with_stock(
        tmp_path / "shop", stock=3, batches={1: [2, 2], 2: [1, 1]}
    )
    book_dir = str(tmp_path / "book")

    def fail_publish(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", fail_publish)
        place_pending_orders(spark, shop_dir, book_dir)
    after_failure = OrderBook.open(read_shop(spark, shop_dir), book_dir)
    assert (get_stock_quantity(after_failure), after_failure.shop().orders.count()) == (
        3,
        0,
    )

    after_retry = place_pending_orders(spark, shop_dir, book_dir)
    assert collect_sorted(after_retry.outcomes()) == [
        (1, "stock", 1, 2),
        (2, "accepted", 1, 2),
    ]
    today = spark.sql("SELECT current_date()").first()[0]
    assert collect_sorted(after_retry.shop().orders) == [(2, 1, today, "Pending", ONE)]

    after_rerun = place_pending_orders(spark, shop_dir, book_dir)
    assert (after_rerun.version.number, get_stock_quantity(after_rerun)) == (
        after_retry.version.number,
        1,
    )
