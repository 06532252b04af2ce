"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up_tables, one_by_one
from tests.support import assert_matches_sql, sort_rows, collect_sorted, connect_duckdb
from tillbook.catalog import load_equivalent_sql
from tillbook.operators.reports import cast_decimals_to_double
from tillbook.plans.shop.order_book import OrderBook
from tillbook.plans.shop.tables import SPECS, read_shop
from tillbook.session import settings
from tillbook.sources import files
from tillbook.streaming import orders, queries, sales
from tillbook.streaming.runner import StreamOptions, await_termination

TABLES = made_up_tables.generate_edge_case_tables()
ONE_FILE_AT_A_TIME = StreamOptions(max_batch_bytes=1, state_partitions=2)


def write_input_file(path: Path, table: str, rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(made_up_tables.to_arrow(rows, made_up_tables.SCHEMAS[table]), path)
    return str(path.parent)


def write_input_splits(tmp_path: Path, table: str, *split_ids: int) -> str:
    for split_id in split_ids:
        write_input_file(
            tmp_path / "inbox" / f"{split_id}.parquet",
            table,
            TABLES[table][split_id::3],
        )
    return str(tmp_path / "inbox")


def crash_after_first_commit(monkeypatch, start):
    """Fail a stream after its sink commits but before the batch is committed to the checkpoint."""
    original_publish = files.publish_text

    def publish_and_fail(*args):
        original_publish(*args)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(files, "publish_text", publish_and_fail)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            await_termination(*start())


@pytest.mark.parametrize(
    ("start_stream", "table_of", "query"),
    [
        (
            sales.start_customer_totals,
            sales.customer_totals_table,
            queries.stream_customer_totals,
        ),
        (sales.start_daily_sales, sales.daily_sales_table, queries.stream_daily_sales),
    ],
)
def test_totals_are_correct_after_micro_batch_replay(
    spark, awkward_dir, tmp_path, monkeypatch, start_stream, table_of, query
):
    input_dir = write_input_splits(tmp_path, "sales_raw", 2)
    output_dir = str(tmp_path / "output")

    def start():
        return start_stream(spark, input_dir, output_dir, ONE_FILE_AT_A_TIME)

    await_termination(*start())
    write_input_splits(tmp_path, "sales_raw", 0, 1)
    crash_after_first_commit(monkeypatch, start)
    await_termination(*start())

    totals_df = cast_decimals_to_double(table_of(spark, output_dir).read())
    assert_matches_sql(totals_df, awkward_dir, load_equivalent_sql(query))


def test_processing_time_trigger_picks_up_new_files(spark, awkward_dir, tmp_path):
    input_dir = write_input_splits(tmp_path, "sales_raw", 0)
    options = StreamOptions("1 second", None, 2)
    [stream] = sales.start_customer_totals(spark, input_dir, str(tmp_path), options)
    try:
        stream.processAllAvailable()
        write_input_file(tmp_path / "rest.parquet", "sales_raw", TABLES["sales_raw"])
        os.link(tmp_path / "rest.parquet", f"{input_dir}/rest.parquet")
        stream.processAllAvailable()
    finally:
        stream.stop()

    totals_df = cast_decimals_to_double(
        sales.customer_totals_table(spark, str(tmp_path)).read()
    )
    assert_matches_sql(
        totals_df, awkward_dir, load_equivalent_sql(queries.stream_customer_totals)
    )


def test_session_config_sets_state_partitions_and_micro_batch_size(
    spark, awkward_dir, tmp_path
):
    input_dir = write_input_splits(tmp_path, "sales_raw", 0, 1, 2)
    max_bytes = str(os.path.getsize(f"{input_dir}/0.parquet") // 3)
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": max_bytes,
    }
    with settings(spark, conf):
        [stream] = sales.start_customer_totals(spark, input_dir, str(tmp_path))
        await_termination(stream)

    progress = [batch for batch in stream.recentProgress if batch.numInputRows]
    assert [batch.stateOperators[0].numShufflePartitions for batch in progress] == [
        3,
        3,
        3,
    ]
    totals_df = cast_decimals_to_double(
        sales.customer_totals_table(spark, str(tmp_path)).read()
    )
    assert_matches_sql(
        totals_df, awkward_dir, load_equivalent_sql(queries.stream_customer_totals)
    )


def test_rows_without_a_valid_date_are_quarantined(spark, tmp_path):
    base_row = TABLES["sales_raw"][0]
    rows = [
        (*base_row[:2], day, *base_row[3:])
        for day in ("1/2/2024", "2/30/2024", "1/2/24", None)
    ]
    input_dir = write_input_file(tmp_path / "inbox" / "0.parquet", "sales_raw", rows)
    await_termination(
        *sales.start_daily_sales(spark, input_dir, str(tmp_path), ONE_FILE_AT_A_TIME)
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "quarantine"))
    ) == sort_rows(rows[1:])


@pytest.mark.parametrize(
    ("options", "n_commits"), [(StreamOptions(), 2), (ONE_FILE_AT_A_TIME, 5)]
)
def test_deliveries_are_applied_atomically_and_exactly_once_across_restart(
    spark, awkward_dir, tmp_path, monkeypatch, options, n_commits
):
    initial_shop = read_shop(spark, awkward_dir)
    book_dir = str(tmp_path / "book")

    def deliver_batches(batch_ids):
        for table in "new_orders", "new_order_items":
            rows = [row for row in TABLES[table] if row[1] in batch_ids]
            write_input_file(
                tmp_path / "inbox" / f"[{batch_ids}]" / f"{table}.parquet", table, rows
            )

    def start():
        input_glob = f"{tmp_path}/inbox/*"
        return orders.start_order_placement(
            initial_shop, input_glob, book_dir, one_by_one.RUN_DATE, options
        )

    deliver_batches(range(0, 100))
    deliver_batches(range(100, 200))
    crash_after_first_commit(monkeypatch, start)
    # Write the backlog in reverse order, so later batches have older modification times.
    for batch_ids in range(500, 1000), range(350, 500), range(200, 350):
        deliver_batches(batch_ids)
    await_termination(*start())

    book = OrderBook.open(initial_shop, book_dir)
    assert (book.version.number, len(book.version.folders("orders"))) == (n_commits, 2)
    reference_db, expected_outcomes = one_by_one.apply_pending_batches(awkward_dir)
    assert collect_sorted(book.outcomes()) == expected_outcomes
    for spec, table in zip(SPECS, book.shop()):
        assert collect_sorted(table) == sort_rows(
            reference_db.rows(spec.name, spec.schema.names)
        )


def test_units_sold_and_remaining_stock(spark, data_dir):
    products = one_by_one.apply_pending_batches(data_dir)[0].tables["products"]
    initial_stock = (
        connect_duckdb(data_dir)
        .sql("SELECT product_id, stock_qty FROM shop_products")
        .fetchall()
    )
    remaining = {product_id: row["stock_qty"] for product_id, row in products.items()}
    expected = [
        (product, stock - remaining[product], remaining[product])
        for product, stock in initial_stock
    ]
    assert collect_sorted(queries.stream_place_orders(spark, data_dir)) == sort_rows(
        expected
    )
