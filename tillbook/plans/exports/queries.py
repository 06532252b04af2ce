"""Profiling queries for the listing and sales exports loaded in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import profiling
from tillbook.operators.reports import union_with_label
from tillbook.plans.listings import export as listings
from tillbook.plans.sales import export as sales


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows and data columns in each export."""
    exports = _read_exports(spark, data_dir)
    return union_with_label(
        {name: profiling.table_shape(df) for name, df in exports.items()}
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of missing values in every data column of each export."""
    exports = _read_exports(spark, data_dir)
    return union_with_label(
        {name: profiling.null_counts(df) for name, df in exports.items()}
    )


def _read_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        listings.TABLE: listings.read_loaded(spark, data_dir).drop(listings.POSITION),
        sales.TABLE: sales.read_loaded(spark, data_dir),
    }
