"""Single-pass approximate distinct counts with fixed-size state per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import quoted

# 2^14 HyperLogLog registers: a standard error of about 0.8% for at most 16 KB per sketch.
_LOG2_REGISTERS = 14

# Every input task produces its own sketches. Merge them into this many buckets first, because the
# sketches from a million tasks would overload a single task.
_MERGE_BUCKETS = 1024


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return exact `non_null` and `approx_distinct` counts per group, as arrays in `columns` order.

    `approx_count_distinct` would need over a thousand buffer columns per input column to reach
    this accuracy.
    """

    def build_sketch(name: str) -> Column:
        # Hash values first because the sketch supports few types and ignores empty strings.
        hashed = F.when(F.isnotnull(quoted(name)), F.xxhash64(quoted(name)))
        return F.hll_sketch_agg(hashed, _LOG2_REGISTERS)

    count_columns = [f"_count_{index}" for index in range(len(columns))]
    sketch_columns = [f"_sketch_{index}" for index in range(len(columns))]
    partial_aggs = (
        df.withColumn("_lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(*by, "_lane")
        .agg(*(F.count(quoted(name)) for name in columns), *map(build_sketch, columns))
        .toDF(*by, "_lane", *count_columns, *sketch_columns)
    )
    totals = [F.coalesce(F.sum(name), F.lit(0)) for name in count_columns]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)) for name in sketch_columns
    ]
    return partial_aggs.groupBy(*by).agg(
        F.array(*totals).alias("non_null"), F.array(*estimates).alias("approx_distinct")
    )
