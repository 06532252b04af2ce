"""Run user-supplied SQL against named DataFrames or stored tables."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.tables import TableFolder


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query against the named `tables`, binding `parameters` to `:name` markers.

    Table names are scoped to this query; no session views are added or modified.
    """
    if not tables:
        raise ValueError("Name at least one table for the query to read.")
    if invalid_names := [name for name in tables if not name.isidentifier()]:
        raise ValueError(f"Table names must be plain identifiers: {invalid_names}")
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{table_{name}}})" for name in tables)
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    return spark.sql(
        f"WITH {ctes} (\n{escaped_query}\n)",
        args=dict(parameters or {}),
        **{f"table_{name}": df for name, df in tables.items()},
    )


def query_folder(
    folder: TableFolder, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Call `run_sql` on the folder's complete tables, loading only those named in the query."""
    tokens = set(re.findall(r"\w+", query.lower()))
    referenced_names = [
        name
        for name in folder.names()
        if name.isidentifier() and name.lower() in tokens
    ]
    tables = {
        name: folder.read(name) for name in referenced_names if folder.is_complete(name)
    }
    return run_sql(folder.spark, query, tables, parameters)
