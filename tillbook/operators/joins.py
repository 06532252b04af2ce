"""Joins that let adaptive query execution (AQE) split skewed keys.

Spark splits a skewed join partition only if both sides come directly from the join's own shuffles,
and never on the null-padded side of an outer join. These functions return the same rows as the
plain joins while meeting both conditions. None forces a broadcast: Spark chooses one when runtime
statistics show that a side is small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(
    df: DataFrame, agg_df: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to an aggregate on `key`. Null keys match, as in grouping.

    A plain equi-join would reuse the aggregate's partitioning and send a hot key to a single task.
    The null-safe comparison has its own partitioning, at the cost of shuffling the aggregate.
    """
    join_keys = [key] if isinstance(key, str) else key
    aliases = {name: f"_matched_{name}" for name in join_keys}
    conditions = [F.equal_null(name, alias) for name, alias in aliases.items()]
    return df.join(agg_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_distinct_lookup(
    agg_df: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Join an aggregate to the dimension's distinct values of `columns` for each key.

    Dimension rows that differ only in other columns do not cause join fan-out. Null keys never
    match.
    """
    lookup = dimension.filter(F.col(key).isNotNull()).select(key, *columns).distinct()
    return join_per_key(lookup, agg_df, key)


def left_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Compute `parents LEFT JOIN children`, tolerating key skew in `children`."""
    return _append_unmatched_parents(
        parents.join(children, key), parents, children, key
    )


def full_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Compute `parents FULL JOIN children`, tolerating key skew in `children`."""
    return _append_unmatched_parents(
        parents.join(children, key, "right"), parents, children, key
    )


def filter_by_keys(existing: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the existing rows whose non-null `key` occurs in `keys_df`.

    An outer join cannot broadcast its preserved side, so looking up a few rows would shuffle the
    whole existing table. Pre-filter it with this semi join, where Spark can broadcast the keys.
    """
    lookup_keys = keys_df.select(F.col(key).alias("_wanted")).distinct()
    return existing.join(lookup_keys, F.col(key) == F.col("_wanted"), "left_semi")


def find_new_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows not in `existing`, using null-safe equality.

    A small batch does not shuffle the existing table.
    """
    matched = join_per_key(existing, incoming, incoming.columns, "left_semi")
    return join_per_key(incoming, matched, incoming.columns, "left_anti")


def flag_matches(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str, *, repeats: bool = False
) -> DataFrame:
    """Add `flag_col`, indicating whether the row's non-null `key` occurs in `lookup`.

    Set `repeats` if `lookup` may contain duplicate keys.
    """
    lookup_keys = (
        lookup.filter(F.isnotnull(key)).select(key).withColumn(flag_col, F.lit(True))
    )
    if repeats:
        joined = join_per_key(df, lookup_keys.distinct(), key, "left")
    else:
        joined = df.join(lookup_keys, key, "left")
    return joined.withColumn(flag_col, F.isnotnull(flag_col))


def upsert(existing: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `updates` plus the existing rows with no matching key. Key matching is null-safe."""
    return join_per_key(existing, updates.select(*key), key, "left_anti").unionByName(
        updates
    )


def _append_unmatched_parents(
    matched: DataFrame, parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return matched.unionByName(unmatched_parents, allowMissingColumns=True)
