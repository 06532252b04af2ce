"""Limits, ranks and running totals that avoid moving a whole table or large group to one task.

A window function sorts each window partition in a single task. These functions instead
range-partition the rows by sort order, compute local results in each partition, and add offsets
from the preceding partitions. The results match those of the plain window function.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import join_per_key
from tillbook.sources.scratch import materialize

SortKey = Column | str

_SLICE_COLUMN = "_slice"

# `monotonically_increasing_id` stores the row index within each partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def top_k(df: DataFrame, order_by: Sequence[SortKey], k: int) -> DataFrame:
    """Return the first `k` rows in the given order. Each task emits only its local top `k`."""
    return df.orderBy(*order_by).limit(k)


def head_rows(df: DataFrame, order_by: Sequence[str] = (), n: int = 5) -> DataFrame:
    """Return the first `n` rows by the given columns, or any `n` rows if none are given."""
    return top_k(df, order_by, n) if order_by else df.limit(n)


def tail_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the last `n` rows by the given columns, in ascending order."""
    return top_k(df, [F.desc(name) for name in order_by], n).orderBy(*order_by)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[SortKey]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark applies this filter to every input partition before the shuffle, so even a hot key
    shuffles only one row per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def top_k_with_ranks(
    df: DataFrame, rank_by: SortKey, tie_breakers: Sequence[SortKey], k: int
) -> DataFrame:
    """Return the first `k` rows with their global `rank` and `dense_rank`.

    Any row that outranks a selected row is also selected, so only those `k` need to be ranked. The
    tie breakers determine which rows are selected but do not affect their ranks.
    """
    rank_window = Window.orderBy(rank_by)
    return (
        top_k(df, [rank_by, *tie_breakers], k)
        .withColumn("rank", F.rank().over(rank_window).cast("bigint"))
        .withColumn("dense_rank", F.dense_rank().over(rank_window).cast("bigint"))
        .orderBy(rank_by, *tie_breakers)
    )


def with_ranks(df: DataFrame, value_col: str) -> DataFrame:
    """Add each row's `rank` and `dense_rank` by descending `value_col`; nulls tie last.

    Only distinct values are ranked, so ties cannot cause skew. `df` is read twice, so materialize
    it first if it is expensive.
    """
    cumulative_counts = with_running_totals(
        df.groupBy(value_col).agg(F.count("*").alias("tied")),
        order_by=[F.desc(value_col)],
        totals={"reached": F.col("tied"), "dense_rank": F.lit(1)},
    )
    ranks = cumulative_counts.select(
        value_col, (F.col("reached") - F.col("tied") + 1).alias("rank"), "dense_rank"
    )
    return join_per_key(df, ranks, value_col)


def sort_and_rank(
    df: DataFrame, value_col: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Sort the rows by descending `value_col` and add their `rank`; nulls tie last.

    The tie breakers order rows of equal rank and allow them to be distributed across tasks. The
    materialized partitions are shuffled once, for both ranking and sorting.
    """
    order_by = [F.desc(value_col), *tie_breakers]
    partitioned = _materialize_sorted_partitions(df, "_place", order_by)
    boundaries = partitioned.groupBy(_SLICE_COLUMN).agg(
        F.count("*").alias("size"),
        F.min(F.struct(F.col(value_col).alias("value"), "_place")).alias("last"),
    )
    boundary_window = Window.orderBy(_SLICE_COLUMN)
    row_offset = F.sum("size").over(boundary_window) - F.col("size")
    boundaries = boundaries.withColumns(
        {"_before": row_offset, "_open": F.lag("last").over(boundary_window)}
    )
    # A partition's last value may continue into later ones, keeping the rank it first received.
    continues_tie = F.isnotnull("_open") & F.equal_null("last.value", "_open.value")
    last_rank = F.when(~continues_tie, F.col("_before") + F.col("last._place"))
    previous_rank = F.max(last_rank).over(
        boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = boundaries.select(
        _SLICE_COLUMN, "_before", "_open", previous_rank.alias("_open_rank")
    )

    offset_rank = F.col("_before") + F.rank().over(
        Window.partitionBy(_SLICE_COLUMN).orderBy(F.desc(value_col))
    )
    is_boundary_tie = F.isnotnull("_open") & F.equal_null(value_col, "_open.value")
    return (
        partitioned.repartitionByRange(_SLICE_COLUMN)
        .join(F.broadcast(offsets), _SLICE_COLUMN)
        .withColumn(
            "rank", F.when(is_boundary_tie, F.col("_open_rank")).otherwise(offset_rank)
        )
        .orderBy(_SLICE_COLUMN, *order_by)
        .drop("_place", *offsets.columns)
    )


def with_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[SortKey], per: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers in the given order, within each `per` group or globally.

    Each row is shuffled once: by group if the group fits in one task, otherwise by range.
    """
    if not per:
        return _with_global_row_numbers(df, output_col, order_by)
    df = materialize(df, "rows-to-number")
    spark, group_key = df.sparkSession, F.struct(*per)
    # The collect is bounded: there are fewer groups above this size than there are partitions.
    avg_partition_size = df.count() / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    group_sizes = df.groupBy(F.xxhash64(group_key)).count()
    skewed_hashes = [
        key_hash
        for key_hash, _ in group_sizes.filter(
            F.col("count") > avg_partition_size
        ).collect()
    ]

    row_number = (
        F.row_number().over(Window.partitionBy(*per).orderBy(*order_by)).cast("bigint")
    )
    if not skewed_hashes:
        return df.withColumn(output_col, row_number)
    is_skewed = F.xxhash64(group_key).isin(skewed_hashes)
    numbered = _with_global_row_numbers(
        df.filter(is_skewed), output_col, [*per, *order_by]
    )
    group_offsets = numbered.groupBy(*per).agg((F.min(output_col) - 1).alias("_before"))
    skewed_df = join_per_key(numbered, F.broadcast(group_offsets), per)
    skewed_df = skewed_df.withColumn(
        output_col, F.col(output_col) - F.col("_before")
    ).drop("_before")
    return (
        df.filter(~is_skewed).withColumn(output_col, row_number).unionByName(skewed_df)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[SortKey],
    totals: Mapping[str, Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named expression in `totals`.

    Sums reset for each `per` group and treat null as zero. Rows that tie on `order_by` are
    processed in arbitrary order by a single task, so include a high-cardinality column.
    """
    totals = {name: F.coalesce(value, F.lit(0)) for name, value in totals.items()}
    partitioned = materialize(_range_partition(df, [*per, *order_by]), "slices")
    running_window = (
        Window.partitionBy(_SLICE_COLUMN, *per)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = partitioned.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )
    return _add_partition_offsets(local_totals, partitioned, totals, per)


def _with_global_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[SortKey]
) -> DataFrame:
    """Number all rows by adding the preceding partitions' row count to each local row number."""
    partitioned = _materialize_sorted_partitions(df, output_col, order_by)
    return _add_partition_offsets(
        partitioned, partitioned, {output_col: F.lit(1)}, per=()
    )


def _materialize_sorted_partitions(
    df: DataFrame, output_col: str, order_by: Sequence[SortKey]
) -> DataFrame:
    """Materialize the rows with their partition ID and 1-based local row number (`output_col`)."""
    local_row_number = F.monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    numbered = (
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, local_row_number)
    )
    return materialize(numbered, "slices")


def _range_partition(df: DataFrame, order_by: Sequence[SortKey]) -> DataFrame:
    """Range-partition the rows and add each row's partition ID.

    Spark resamples the range boundaries on every read. Materialize the result so that all reads
    and retried tasks see the same partitions.
    """
    return df.repartitionByRange(*order_by).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )


def _add_partition_offsets(
    local_totals: DataFrame,
    partitioned: DataFrame,
    totals: Mapping[str, Column],
    per: Sequence[str],
) -> DataFrame:
    """Add the preceding partitions' totals to `local_totals`, which reset in each partition.

    Only a partition's last group can continue into the next partition, so one offset row per
    partition is broadcast, regardless of the number of rows and groups.
    """
    partition_totals = partitioned.groupBy(_SLICE_COLUMN, *per).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    if per:
        last_group = F.max(F.struct(*per, *totals)).alias("_last")
        partition_totals = (
            partition_totals.groupBy(_SLICE_COLUMN)
            .agg(last_group)
            .select(_SLICE_COLUMN, "_last.*")
        )
    running_window = Window.partitionBy(*per).orderBy(_SLICE_COLUMN)
    offsets = partition_totals.select(
        (F.col(_SLICE_COLUMN) + 1).alias(_SLICE_COLUMN),
        *per,
        F.struct(
            *(F.sum(name).over(running_window).alias(name) for name in totals)
        ).alias("_carried"),
    )
    adjusted_totals = {
        name: F.col(name) + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name in totals
    }
    joined = join_per_key(
        local_totals, F.broadcast(offsets), [_SLICE_COLUMN, *per], "left"
    )
    return joined.withColumns(adjusted_totals).drop(_SLICE_COLUMN, "_carried")
