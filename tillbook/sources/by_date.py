"""Date-partitioned tables that support partition pruning on date range reads.

Partitioning serves the same purpose for Parquet as a date index does for a database.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

_MONTH_PARTITION_COLUMN = "stored_month"


def write_by_date(df: DataFrame, path: str, date_column: str) -> None:
    """Write `df` as a new table partitioned by month, with each file sorted by date."""
    (
        df.withColumn(_MONTH_PARTITION_COLUMN, F.trunc(date_column, "month"))
        # Unlike a repartition by month, a rebalance splits a skewed month across multiple tasks.
        .hint("rebalance", _MONTH_PARTITION_COLUMN)
        .sortWithinPartitions(_MONTH_PARTITION_COLUMN, date_column)
        .write.parquet(path, partitionBy=_MONTH_PARTITION_COLUMN)
    )


def read_date_range(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_column: str,
    start: date,
    end: date,
) -> DataFrame:
    """Read rows dated `start` to `end`, inclusive, from a table written by `write_by_date`."""
    stored_schema = StructType(
        [*schema, StructField(_MONTH_PARTITION_COLUMN, DateType())]
    )
    return (
        spark.read.schema(stored_schema)
        .parquet(path)
        .filter(F.col(_MONTH_PARTITION_COLUMN).between(start.replace(day=1), end))
        .filter(F.col(date_column).between(start, end))
        .drop(_MONTH_PARTITION_COLUMN)
    )
