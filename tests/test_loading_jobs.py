"""Test loading and refreshing tables from CSV exports. All records are synthetic."""

from decimal import Decimal
from functools import partial

import pytest

from tests.support import create_df, collect_sorted
from tests.test_sales import make_order_line, write_export
from tillbook.cli import main
from tillbook.operators.profiling import value_counts
from tillbook.plans.sales import export, tables
from tillbook.plans.sales.refresh import SalesStore
from tillbook.sources import files
from tillbook.sources.csv import load_csv, scan_csv
from tillbook.sources.sql import query_folder
from tillbook.sources.tables import TableFolder


def test_load_csv_infers_schema_and_creates_queryable_table(spark, tmp_path):
    csv_path = tmp_path / "a.csv"
    folder = TableFolder(spark, str(tmp_path / "tables"))
    csv_path.write_text(
        f"Item No,net.kg,code,blank\n{2**53 + 1},3,3\n1,3.0,3.0\n1,-0,x\n1,2,3,4,5"
    )

    assert collect_sorted(value_counts(load_csv(folder, "items", str(csv_path)))) == [
        ("Item No", "bigint", 1, None, None, 2),
        ("Item No", "bigint", 2**53 + 1, None, None, 1),
        ("blank", "double", None, None, None, 3),
        ("code", "string", None, None, "3", 1),
        ("code", "string", None, None, "3.0", 1),
        ("code", "string", None, None, "x", 1),
        ("net.kg", "double", None, 0.0, None, 1),
        ("net.kg", "double", None, 3.0, None, 2),
    ]
    assert collect_sorted(query_folder(folder, "SELECT sum(`net.kg`) FROM Items")) == [
        (6.0,)
    ]
    assert collect_sorted(
        query_folder(folder, "SELECT record FROM items_quarantine")
    ) == [("1,2,3,4,5",)]


@pytest.mark.usefixtures("spark")
def test_reload_overwrites_table(tmp_path, capsys):
    csv_path = tmp_path / "a.csv"
    data_dir = str(tmp_path / "tables")
    for content in "a,b\nx,y\n", "price\n4000\n321\n":
        csv_path.write_text(content)
        main(["load-csv", str(csv_path), data_dir, "items"])
    main(["sql", data_dir, "SELECT sum(price) FROM items"])
    assert "4321|" in capsys.readouterr().out


@pytest.mark.parametrize("block_bytes", [2**20, 8])
def test_scan_csv_uses_per_file_headers(spark, tmp_path, block_bytes):
    (tmp_path / "1.csv").write_text('a,b\n1,"x\ny"\na,b\nb,a\n2,y,wide\n')
    (tmp_path / "2.csv").write_text("Note,B,A\nn,z,3\nshort\nn,z,4,wide\n")
    (tmp_path / "3.csv").write_text('"A",b\n5,w\n')
    (tmp_path / "4.csv").write_text("a,note,b\n6,m,v\n")

    scan = scan_csv(
        spark, str(tmp_path), ["b", "a"], mixed_headers=True, block_bytes=block_bytes
    )

    assert scan.rows.columns == ["b", "a", "Note"]
    assert collect_sorted(scan.rows) == [
        (None, None, "short"),
        ("a", "b", None),
        ("v", "6", "m"),
        ("w", "5", None),
        ("x\ny", "1", None),
        ("z", "3", "n"),
    ]
    assert collect_sorted(scan.rejected.select("record")) == [
        ("2,y,wide",),
        ("n,z,4,wide",),
    ]


def test_load_stages_mixed_schemas_and_rejects_missing_columns(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path / "tables"))
    write_export(
        tmp_path / "a" / "1.csv",
        [make_order_line(1, "Zoë", "1.00005"), (*make_order_line(2, "B", "1"), "9")],
    )
    reordered_rows = [("€ 9", *make_order_line(3, "C", "2")[::-1])]
    csv_dir = write_export(
        tmp_path / "a" / "2.csv", reordered_rows, ["Ship-Cost", *export.HEADER[::-1]]
    )

    loaded_tables = tables.load_files(folder, csv_dir)
    with pytest.raises(ValueError, match="3.csv lacks Row ID"):
        tables.load_files(
            folder, write_export(tmp_path / "a" / "3.csv", [], export.HEADER[1:])
        )

    assert collect_sorted(
        loaded_tables.staging["row_id", "customer_id", "sales", "ship_cost"]
    ) == [
        (1, "Zoë", Decimal("1.0001"), None),
        (3, "C", 2, "€ 9"),
    ]
    assert [df.count() for df in loaded_tables] == [2, 2, 1, 2]
    assert collect_sorted(folder.read("quarantine").select("reason")) == [
        ("too_many_fields",)
    ]


def test_refresh_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    existing_rows = [
        make_order_line(1, "A", "5"),
        make_order_line(1, "A", "5", "Agra"),
        make_order_line(2, "B", "5.004"),
    ]
    existing_rows += [
        make_order_line(3, "C", "1"),
        make_order_line(4, "D", None),
        make_order_line(5, None, "99"),
    ]
    store = SalesStore(spark, str(tmp_path / "book"))
    quarantine_dir = str(tmp_path / "quarantine")
    store.create_if_absent(create_df(spark, export.SCHEMA, existing_rows))
    incoming_rows = [
        make_order_line(3, "X", "8"),
        make_order_line(3, "E", "7"),
        make_order_line(6, "B", "0.001"),
        make_order_line(None, "Y", "1"),
    ]
    refresh = partial(
        store.refresh,
        write_export(tmp_path / "csv" / "1.csv", incoming_rows),
        quarantine_dir,
    )

    def snapshot_tables():
        return {name: collect_sorted(df) for name, df in store.tables().items()}

    def fail_publish(*_args):
        raise InterruptedError

    before = snapshot_tables()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", fail_publish)
        refresh()
    assert snapshot_tables() == before

    assert collect_sorted(refresh()) == [
        ("A", 5, 5, 1, 3),
        ("B", 5, Decimal("5.01"), 1, 2),
        ("C", 1, None, 3, 4),
        ("D", None, None, 4, 4),
        ("E", None, 7, 4, 1),
    ]
    after = snapshot_tables()
    assert [row[0] for row in after["customers"]] == [
        None,
        "A",
        "A",
        "B",
        "C",
        "D",
        "E",
    ]
    assert after["products"] == before["products"]

    store.create_if_absent(create_df(spark, export.SCHEMA, existing_rows))
    refresh()
    assert snapshot_tables() == after
    assert collect_sorted(spark.read.parquet(quarantine_dir).select("reason")) == [
        ("no_row_id",)
    ]
