"""Helpers for formatting and combining results for reports."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.functions.columns import column


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Intended as a final step; preserves row order."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: column(name).cast("double") for name in decimal_columns}
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_label(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union all tables, prepending a `label` column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in tables.items()
    )


def row_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """Return the name and n_rows of each table, including empty tables."""
    n_rows = F.count("*").alias("n_rows")
    return union_with_label(
        {name: df.agg(n_rows) for name, df in tables.items()}, label
    )
