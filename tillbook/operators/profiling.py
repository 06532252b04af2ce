"""Table profiling. Each profile scans the table once, regardless of the number of columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import column, hash_columns, quoted
from tillbook.functions.parsing import is_bigint, is_number
from tillbook.operators.sketches import estimate_distinct

_INFERRED_TYPES = ("bigint", "double", "string")


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with n_rows and n_columns."""
    n_columns = F.lit(len(df.columns)).cast("bigint")
    return df.agg(F.count("*").alias("n_rows"), n_columns.alias("n_columns"))


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's data_type and non_null count, along with the table's n_rows.

    In a floating-point column, NaN counts as null.
    """
    non_null_counts = [
        (
            F.count_if(~F.isnan(quoted(name)) & F.isnotnull(quoted(name)))
            if data_type in ("float", "double")
            else F.count(quoted(name))
        )
        for name, data_type in df.dtypes
    ]
    stats = df.agg(
        F.lit([data_type for _, data_type in df.dtypes]).alias("data_type"),
        F.array(*non_null_counts).alias("non_null"),
        F.array_repeat(F.count("*"), len(non_null_counts)).alias("n_rows"),
    )
    return _explode_column_stats(stats, df.columns)


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's count of null or NaN values as n_null."""
    return column_info(df).selectExpr("column_name", "n_rows - non_null AS n_null")


def infer_types(text_df: DataFrame) -> DataFrame:
    """Return column_position, column_name and the inferred data_type of each string column.

    The type is the narrowest of bigint, double and string that fits all values. A column with no
    non-null values is inferred as double.
    """
    names = F.lit(text_df.columns)
    text = F.col("text")
    type_rank = (
        F.when(~is_number(text), 2).when(is_bigint(text), 0).when(text.isNotNull(), 1)
    )
    cells = text_df.select(F.posexplode(F.array("*")).alias("index", "text"))
    column_indices = text_df.sparkSession.range(len(text_df.columns), numPartitions=1)
    max_type_rank = F.max("breadth")
    return (
        cells.select("index", type_rank.alias("breadth"))
        .unionByName(column_indices.toDF("index"), allowMissingColumns=True)
        .groupBy("index")
        .agg(
            F.when(max_type_rank == 2, "string")
            .when(max_type_rank == 0, "bigint")
            .alias("data_type")
        )
        .select(
            (F.col("index") + 1).alias("column_position"),
            F.get(names, "index").alias("column_name"),
            F.coalesce("data_type", F.lit("double")).alias("data_type"),
        )
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Return n_rows for each column_name, data_type and distinct value, including null.

    The value appears in bigint_value or double_value if it has that type, else in string_value.
    """

    def build_value_struct(name: str, data_type: str) -> Column:
        value_type = data_type if data_type in _INFERRED_TYPES else "string"
        values = {
            dtype: column(name) if dtype == value_type else F.lit(None)
            for dtype in _INFERRED_TYPES
        }
        return F.struct(
            *(
                value.cast(dtype).alias(f"{dtype}_value")
                for dtype, value in values.items()
            )
        )

    names, types = map(list, zip(*df.dtypes))
    cells = df.select(
        F.posexplode(F.array(*map(build_value_struct, names, types))).alias(
            "index", "cell"
        )
    )
    counts = cells.groupBy("index", "cell").agg(F.count("*").alias("n_rows"))
    return counts.select(
        F.get(F.lit(names), "index").alias("column_name"),
        F.get(F.lit(types), "index").alias("data_type"),
        "cell.*",
        "n_rows",
    )


def approx_distinct_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact non_null count and approximate distinct count."""
    return _explode_column_stats(estimate_distinct(df, df.columns), df.columns)


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return a single row with n_duplicates, the duplicate row count excluding first occurrences.

    Rows are compared on all columns, and nulls compare equal.
    """
    occurrences = df.groupBy(hash_columns(df.columns)).count()
    return occurrences.agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n_duplicates")
    )


def _explode_column_stats(stats: DataFrame, column_names: list[str]) -> DataFrame:
    """Explode a single row of arrays, aligned with `column_names`, into one row per column_name."""
    named_stats = stats.select(F.lit(column_names).alias("column_name"), "*")
    return named_stats.select(F.inline(F.arrays_zip(*named_stats.columns)))
