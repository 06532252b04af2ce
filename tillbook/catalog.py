"""Catalog of built-in queries and their equivalent SQL."""

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.exports import queries as exports
from tillbook.plans.listings import queries as listings
from tillbook.plans.sales import queries as sales
from tillbook.plans.shop import queries as shop
from tillbook.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def get_builtin_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name. Each takes `(spark, data_dir)`."""
    modules = (listings, exports, shop, sales, streams)
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }


def load_equivalent_sql(query: Query) -> str | None:
    """Load `sql/<name>.sql` from the query's package, or return None if it has no SQL equivalent.

    The SQL targets DuckDB and reads views named after the tables. The tests compare its result
    with the Spark query's.
    """
    package = inspect.getmodule(query).__package__
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a `queries` module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
