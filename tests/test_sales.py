"""Test the sales analyses and jobs on synthetic exports."""

import csv
from decimal import Decimal
from functools import partial

import pytest
from tests.support import (
    MANY_PARTITIONS,
    create_df,
    collect_in_order,
    collect_sorted,
)
from tillbook.catalog import get_builtin_queries
from tillbook.plans.sales import customers, deliveries, export, tables
from tillbook.plans.sales.analysis import analyse_export
from tillbook.session import settings
from tillbook.sources import files
from tillbook.sources.tables import TableFolder


def make_order_line(row_id, customer, sales, city="Pune", region="East"):
    values = {
        "row_id": row_id,
        "order_id": f"O{row_id}",
        "sales": sales and Decimal(sales),
    }
    values |= {
        "customer_id": customer,
        "customer_name": customer,
        "city": city,
        "region": region,
    }
    return tuple(values.get(name) for name in export.SCHEMA.names)


def write_export(path, rows, header=export.HEADER):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=export.ENCODING) as file:
        csv.writer(file).writerows([header, *rows])
    return str(path.parent)


@pytest.fixture(scope="module")
def three_addresses(spark):
    """Return customer metrics and a customers table in which A has three addresses.

    Total sales are 100 for A, 200 for B and C (tied after rounding), and 50 for D.
    """
    rows = [
        make_order_line(1, "A", "30"),
        make_order_line(2, "A", "30", "Agra"),
        make_order_line(3, "A", "40", region="West"),
    ]
    rows += [
        make_order_line(4, "B", "100"),
        make_order_line(5, "B", "100"),
        make_order_line(6, "C", "200.004"),
        make_order_line(7, "D", "50"),
    ]
    sales_df = create_df(spark, export.SCHEMA, rows)
    return customers.aggregate_customer_metrics(
        tables.lines_of(sales_df)
    ), tables.customers_of(sales_df)


def test_join_on_customer_id_fans_out_per_address(three_addresses):
    top_customers_df = customers.top_with_profit(*three_addresses).drop(
        "segment", "total_profit"
    )
    assert collect_in_order(top_customers_df) == [
        ("A", 300, 1),
        ("B", 200, 2),
        ("C", 200, 2),
    ]
    summary_df = customers.regional_summary(*three_addresses).filter(
        "customer_id = 'A'"
    )
    assert collect_sorted(summary_df["region", "total_sales", "total_orders"]) == [
        ("East", 200, 3),
        ("West", 100, 3),
    ]
    expected_ranking = [
        ("B", 200, 1),
        ("C", 200, 1),
        *[("A", 100, 3)] * 3,
        ("D", 50, 6),
    ]
    assert collect_in_order(customers.ranking(*three_addresses)) == expected_ranking


def test_deduplicating_customers_prevents_inflated_totals(three_addresses):
    metrics_df, customers_df = three_addresses
    deduplicated_df = customers.deduplicate_customers(customers_df)
    expected = [("B", 200, 1), ("C", 200, 1), ("A", 100, 3), ("D", 50, 4)]
    top_customers_df = customers.top_with_profit(metrics_df, deduplicated_df).drop(
        "segment", "total_profit"
    )
    assert collect_in_order(top_customers_df) == expected[:3]
    assert collect_in_order(customers.ranking(metrics_df, deduplicated_df)) == expected
    assert (
        collect_in_order(customers.top_customers(metrics_df, customers_df)) == expected
    )


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("customer_ranking", "rank", False),
        ("customers_above_average", "total_sales", True),
        ("customer_max_sale", "highest_order_value", True),
        ("single_order_customers", "customer_name", False),
        ("revenue_by_status", "revenue", True),
    ],
)
def test_query_results_are_sorted(spark, awkward_dir, name, column, descending):
    with settings(spark, MANY_PARTITIONS):
        values = [
            row[column]
            for row in get_builtin_queries()[name](spark, awkward_dir).collect()
        ]
    assert values == sorted(
        values, key=lambda v: (v is not None, v), reverse=descending
    )


def test_scan_resolves_columns_by_name_and_ignores_extra_columns(spark, tmp_path):
    rows = [make_order_line(1, "A", "1.5"), make_order_line(2, "B", "2")]
    reordered_rows = [("India", *row[::-1]) for row in rows]
    csv_dir = write_export(
        tmp_path / "a" / "1.csv", reordered_rows, ("Country", *export.HEADER[::-1])
    )
    assert collect_sorted(export.scan_files(spark, csv_dir).rows) == rows
    ranking_df = analyse_export(spark, csv_dir, str(tmp_path / "output"))
    assert collect_sorted(ranking_df) == [("A", 1.5, 2), ("B", 2, 1)]

    with pytest.raises(ValueError, match="lacks Profit"):
        export.scan_files(
            spark, write_export(tmp_path / "b" / "1.csv", [], export.HEADER[:-1])
        )


def test_reload_overwrites_staging_and_creates_only_missing_tables(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    lines = [
        make_order_line(1, "A", "1"),
        make_order_line(2, "B", "1"),
        make_order_line(3, "C", "1"),
    ]
    export_dfs = [create_df(spark, export.SCHEMA, lines[:n] * 2) for n in (1, 2, 3)]
    tables.derive_table(folder, "customers", export_dfs[0])

    counts = collect_sorted(tables.load_sequentially(folder, export_dfs[1:]))

    derived_counts = [("customers", 1), ("orders", 2), ("products", 1)]
    assert [row[1:] for row in counts] == [
        *derived_counts,
        ("staging", 4),
        *derived_counts,
        ("staging", 6),
    ]


def test_merge_delivery_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    existing_rows = [
        make_order_line(1, "A", "1"),
        make_order_line(1, "A", "2"),
        make_order_line(2, "B", "1"),
        make_order_line(2, "B", "2"),
    ]
    table = deliveries.open_lines_table(spark, str(tmp_path / "lines"))
    table.create_if_absent(
        tables.lines_of(create_df(spark, export.SCHEMA, existing_rows))
    )
    before = collect_sorted(table.read())
    first_file_rows = [
        make_order_line("7d", "X", "1"),
        make_order_line(3, "C", "5"),
        make_order_line(3, "C", "4"),
        make_order_line(2, "B", "7"),
    ]
    write_export(tmp_path / "csv" / "1.csv", first_file_rows)
    csv_dir = write_export(
        tmp_path / "csv" / "2.csv",
        [make_order_line(2, "B", None), (*first_file_rows[1], "extra")],
    )
    merge = partial(
        deliveries.merge_delivery, table, csv_dir, str(tmp_path / "quarantine")
    )

    def fail_publish(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", fail_publish)
        merge()
    assert collect_sorted(table.read()) == before

    merged_df = merge()
    assert collect_sorted(merged_df["row_id", "sales", "merge_action"]) == [
        (1, 1, "kept"),
        (1, 2, "kept"),
        (2, None, "updated"),
        (3, 4, "inserted"),
    ]

    merge()
    assert collect_sorted(table.read()) == collect_sorted(
        merged_df.drop("merge_action")
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "quarantine")).select("reason", "record")
    ) == [
        ("no_row_id", "7d,O7d,,,,X,X,,Pune,,East,,,,,1,,,"),
        ("too_many_fields", "3,O3,,,,C,C,,Pune,,East,,,,,5,,,,extra"),
    ]
