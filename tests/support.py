"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.made_up_tables import to_arrow

_SPARK_TYPES = {"VARCHAR": "string"}

# Disable AQE coalescing so small inputs span multiple shuffle partitions, as a large table would.
MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, float(f"{v:.9g}") if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples for order-independent comparison."""
    return sort_rows(df.collect())


def collect_in_order(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that rows match, including duplicates, in any order and within a float tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )


def run_checks_concurrently(
    checks: Mapping[str, Callable[[], None]],
) -> dict[str, BaseException | None]:
    """Run checks concurrently and return each one's exception, or None if it passed.

    Small Spark jobs leave enough spare capacity to run several at once.
    """
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check) for name, check in checks.items()}
    return {name: future.exception() for name, future in futures.items()}


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """The result has the columns, types and rows that DuckDB gives for the statement."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(type_), str(type_).lower()) for type_ in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(df.collect(), expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
