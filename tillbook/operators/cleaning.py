"""DataFrame cleaning: column renaming, type conversion, null filling and deduplication."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import column, quoted
from tillbook.functions.parsing import parse_bigint, parse_double
from tillbook.operators.profiling import infer_types


def snake_case(name: str) -> str:
    """Lowercase a column name and replace spaces and hyphens with underscores."""
    return re.sub(r"[ -]", "_", name.lower())


def rename_columns(
    rows: DataFrame, rename: Callable[[str], str] = snake_case
) -> DataFrame:
    """Rename every column. Raises ValueError if the new names contain duplicates."""
    names = [rename(name) for name in rows.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"Renaming {rows.columns} gives two columns the same name.")
    return rows.toDF(*names)


def parse_columns(
    rows: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Convert each given string column using its parser from `tillbook.functions.parsing`."""

    def parse_column(name: str) -> Column:
        # Wrapping the value in a one-element array keeps the parser out of whole-stage codegen.
        # A few inlined parsers make the generated method too large to JIT-compile, slowing the scan.
        return F.transform(F.array(quoted(name)), lambda text: parsers[name](text))[0]

    return rows.withColumns({name: parse_column(name) for name in parsers})


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Convert string columns containing only numbers to numeric types. Inference takes one scan."""
    parsers = {"bigint": parse_bigint, "double": parse_double}
    types = infer_types(raw_df).filter(F.col("data_type") != "string").collect()
    return parse_columns(
        raw_df, {row.column_name: parsers[row.data_type] for row in types}
    )


def fill_missing(
    rows: DataFrame, fill_value: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace nulls with `fill_value` in `columns`, which defaults to all string columns.

    Non-string columns listed in `columns` are cast to string.
    """
    if columns is None:
        columns = [name for name, data_type in rows.dtypes if data_type == "string"]
    return rows.withColumns(
        {
            name: F.coalesce(column(name).cast("string"), F.lit(fill_value))
            for name in columns
        }
    )


def drop_duplicate_rows(rows: DataFrame, position: str | None = None) -> DataFrame:
    """Deduplicate rows, treating nulls as equal.

    If given, the `position` column is excluded from the comparison and the duplicate with the
    lowest position is kept. Partial aggregation removes duplicates before the shuffle, so heavily
    duplicated rows do not cause skew.
    """
    # Spark hashes, compares and copies a struct as one contiguous block of bytes. For wide rows this
    # is about a third faster than grouping by the individual columns.
    dedup_key = F.struct(
        *(quoted(name) for name in rows.columns if name != position)
    ).alias("_row")
    if position is None:
        return rows.select(dedup_key).distinct().select("_row.*")
    deduped_df = rows.groupBy(dedup_key).agg(F.min(quoted(position)).alias(position))
    return deduped_df.select("_row.*", quoted(position)).select(
        *map(quoted, rows.columns)
    )
