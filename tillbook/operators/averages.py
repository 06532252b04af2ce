"""Compare column values with the column mean."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def exceeds_mean(df: DataFrame, value_col: str) -> Column:
    """Return a predicate that is true where `value_col` is strictly greater than its mean in `df`.

    The mean is computed once, as a scalar subquery. The comparison is exact for decimals: a value
    exceeds the mean if and only if it exceeds the mean rounded down to the column's scale.
    """
    value_type = df.schema[value_col].dataType
    if not isinstance(value_type, DecimalType):
        return F.col(value_col) > df.agg(F.avg(value_col)).scalar()

    total = F.sum(value_col)
    count = F.count(value_col)
    rounded_mean = F.try_divide(total, count).cast(value_type)
    ulp = Decimal(1).scaleb(-value_type.scale)
    floored_mean = F.when(rounded_mean * count > total, rounded_mean - ulp).otherwise(
        rounded_mean
    )
    return F.col(value_col) > df.agg(floored_mean.cast(value_type)).scalar()
