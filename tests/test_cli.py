"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from tests.support import collect_sorted
from tillbook.cli import main
from tillbook.plans.sales.queries import top_customers


def test_query_saves_full_result_and_fails_if_output_exists(
    spark, awkward_dir, tmp_path
):
    args = ["query", "top_customers", awkward_dir, "--save", str(tmp_path / "result")]
    main(args)
    assert collect_sorted(spark.read.parquet(args[-1])) == collect_sorted(
        top_customers(spark, awkward_dir)
    )
    with pytest.raises(Exception, match="already exists"):
        main(args)


@pytest.mark.usefixtures("spark")
def test_sql_prints_result(awkward_dir, capsys):
    main(
        [
            "sql",
            awkward_dir,
            "SELECT count(*) AS n_orders FROM shop_orders",
            "shop_orders",
        ]
    )
    assert "60|" in capsys.readouterr().out


def test_read_csv_saves_with_inferred_schema(spark, tmp_path):
    (tmp_path / "prices.csv").write_bytes("n,price\n1,€2\n".encode("windows-1252"))
    output_path = str(tmp_path / "typed")
    main(
        [
            "read-csv",
            str(tmp_path / "prices.csv"),
            "--encoding",
            "windows-1252",
            "--save",
            output_path,
        ]
    )
    assert collect_sorted(spark.read.parquet(output_path)) == [(1, "€2")]


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "The five customers with the highest total sales." in capsys.readouterr().out
