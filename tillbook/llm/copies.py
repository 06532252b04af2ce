"""Exact deduplication and link aggregation shared by the near-duplicate operators.

Each operator compares the deduplicated values in tiles of bounded size. A tile emits each member's
number of linked rows and just enough edges to preserve connectivity, rather than every pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import hash_columns
from tillbook.llm.arrays import to_numpy
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_per_key
from tillbook.sources.scratch import materialize

LINK_SUMMARY_SCHEMA = "number bigint, connected_to bigint, n_links bigint"
EMPTY_LINK_SUMMARY = pa.table(
    dict.fromkeys(["number", "connected_to", "n_links"], np.empty(0, np.int64))
)


def deduplicate_values(df: DataFrame, **derived_columns: Column) -> DataFrame:
    """Deduplicate `(id, value)` rows by `value`, add derived columns and materialize the result.

    Each output row has a `digest`, an occurrence count (`copies`), the minimum id (`first_id`) and
    a surrogate key (`number`). Duplicates are partially aggregated in each task before the shuffle.
    """
    distinct_df = df.groupBy(hash_columns(["value"]).alias("digest")).agg(
        F.first("value").alias("value"),
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
    )
    numbered_df = distinct_df.withColumns(derived_columns).withColumn(
        "number", F.monotonically_increasing_id()
    )
    return materialize(numbered_df, "originals", compression="zstd")


def get_mode_per_group(df: DataFrame, label: str, per: str) -> DataFrame:
    """Return the most frequent non-null `label` as `commonest`, for each `per` group with one."""
    counts_df = df.filter(F.isnotnull(label)).groupBy(per, label).count()
    return counts_df.groupBy(per).agg(
        F.max(F.struct("count", label))[label].alias("commonest")
    )


def summarise_tile(tile: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Build a tile's `LINK_SUMMARY_SCHEMA` rows from its symmetric boolean adjacency matrix."""
    linked_indices = np.flatnonzero(adjacency.any(axis=1))
    adjacency = adjacency[np.ix_(linked_indices, linked_indices)]
    node_ids = to_numpy(tile["number"])[linked_indices]
    counts = to_numpy(tile["copies"])[linked_indices]
    connected_to = np.full(len(linked_indices), -1)
    for start in np.argsort(node_ids):
        frontier = [start] if connected_to[start] < 0 else []
        while len(frontier):
            connected_to[frontier] = node_ids[start]
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (connected_to < 0)
            )
    return pa.table(
        {
            "number": node_ids,
            "connected_to": connected_to,
            "n_links": adjacency @ counts,
        }
    )


def assign_components(
    df: DataFrame, distinct_df: DataFrame, summaries_df: DataFrame, linkable: Column
) -> DataFrame:
    """Return each row's `id`, `n_links` and `component_id` with its deduplicated row's columns.

    Args:
        df: The `(id, value)` rows that `distinct_df` was built from.
        distinct_df: The output of `deduplicate_values`.
        summaries_df: Per-tile link summaries. `n_links` is correct if they count each link once.
        linkable: Whether a value is eligible for linking, including to its own exact duplicates.
    """
    summaries_df = materialize(summaries_df, "links")
    roots_df = connected_components(summaries_df.select("number", "connected_to")).toDF(
        "number", "root"
    )
    linked_df = materialize(
        summaries_df.groupBy("number")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots_df, "number", "left")
        .join(distinct_df.select("number", "first_id"), "number")
        .withColumn("root", F.coalesce("root", "number")),
        "linked",
    )
    component_ids_df = linked_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components_df = join_per_key(
        linked_df.drop("first_id"), component_ids_df, "root"
    ).drop("root")
    per_value_df = distinct_df.drop("value").join(components_df, "number", "left")

    digests_df = df.select("id", hash_columns(["value"]).alias("digest"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    component_id = F.coalesce("component_id", "first_id")
    return digests_df.join(per_value_df, "digest").withColumns(
        {
            "n_links": F.when(linkable, n_links).otherwise(0),
            "component_id": F.when(linkable, component_id).otherwise(F.col("id")),
        }
    )
