"""Batch constraint validation for inserts, with the same results as inserting sequentially."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.admission import (
    REPLAY_LIMIT,
    find_rejected_requests,
    make_resource_key,
)
from tillbook.operators.joins import flag_matches, filter_by_keys, join_per_key
from tillbook.operators.rules import TableSpec, any_violation
from tillbook.sources.scratch import materialize


def find_rejected_inserts(
    rows: DataFrame,
    spec: TableSpec,
    sequence_col: str,
    existing: DataFrame | None = None,
    parents: Mapping[str, DataFrame] | None = None,
    replay_limit: int = REPLAY_LIMIT,
) -> DataFrame:
    """Return the `sequence_col` and `reason` of each rejected row. All other rows are accepted.

    The reason is the first violated constraint: not_null, check, primary_key, unique, foreign_key.
    A key conflicts with existing rows and earlier accepted inserts; rejected rows reserve no keys.

    Validation shuffles only the key columns. The full rows can then be joined to the result on
    `sequence_col`, which cannot be skewed. When appending, the target table and its parents are
    filtered to the keys in the batch before being shuffled.

    Args:
        sequence_col: A unique, non-null column that defines the insert order.
        existing: The rows already in the target table.
        parents: The tables referenced by the spec's foreign keys, by name.
    """
    screened = materialize(
        _validate_inserts(rows, spec, sequence_col, existing, parents or {}),
        f"{spec.name}-keys",
    )
    if len(spec.keys) > 1:
        screened = _resolve_key_conflicts(screened, spec, sequence_col, replay_limit)
    return _get_rejection_reasons(screened, spec, sequence_col)


def _validate_inserts(
    inserts: DataFrame,
    spec: TableSpec,
    sequence_col: str,
    existing: DataFrame | None,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Return each row's keys and the violations that do not depend on other rows in the batch.

    `_contender` marks candidate rows, which have no such violation.
    """
    violation = F.when(any_violation(spec.null_faults()), "not_null")
    violation = violation.when(any_violation(spec.check_faults()), "check")
    key_columns = dict.fromkeys([sequence_col, *spec.keys, *spec.references])
    rows = inserts.select(
        *key_columns, violation.alias("_fault"), F.lit(False).alias("_orphan")
    )

    for foreign_key, parent_name in spec.references.items():
        parent_df = parents[parent_name]
        if existing is not None:
            parent_df = filter_by_keys(parent_df, inserts, foreign_key)
        rows = flag_matches(rows, parent_df, foreign_key, "_known")
        is_orphan = F.isnotnull(foreign_key) & ~F.col("_known")
        rows = rows.withColumn("_orphan", F.col("_orphan") | is_orphan).drop("_known")

    is_candidate = F.isnull("_fault") & ~F.col("_orphan")
    for key in spec.keys:
        if existing is None:
            rows = rows.withColumn(f"_stored_{key}", F.lit(False))
        else:
            # Only the primary key is assumed to be unique in the existing rows.
            conflicts = filter_by_keys(existing, inserts, key)
            rows = flag_matches(
                rows, conflicts, key, f"_stored_{key}", repeats=key != spec.primary_key
            )
        is_candidate &= ~F.col(f"_stored_{key}")
    return rows.withColumn("_contender", is_candidate)


def _resolve_key_conflicts(
    screened: DataFrame, spec: TableSpec, sequence_col: str, replay_limit: int
) -> DataFrame:
    """Clear `_contender` for rows that conflict with an earlier accepted insert on any key.

    With one unique key, the first candidate is accepted. With several, a row rejected on one key
    releases its other keys for later rows, and this effect can cascade.
    """
    resources = [make_resource_key(F.lit(key), F.col(key)) for key in spec.keys]
    requests = (
        screened.filter("_contender")
        .select(
            F.col(sequence_col).alias("request"),
            F.explode(F.array(*resources)).alias("resource"),
        )
        .withColumns({"amount": F.lit(1), "capacity": F.lit(1)})
    )
    rejected = find_rejected_requests(requests, replay_limit)
    flagged = flag_matches(
        screened, rejected.toDF(sequence_col), sequence_col, "_outbid"
    )
    return flagged.withColumn("_contender", F.col("_contender") & ~F.col("_outbid"))


def _get_rejection_reasons(
    screened: DataFrame, spec: TableSpec, sequence_col: str
) -> DataFrame:
    """Return the sequence value and rejection reason of every rejected row."""
    joined = screened
    reason = F.when(F.isnotnull("_fault"), F.col("_fault"))
    for key in spec.keys:
        joined = join_per_key(
            joined, _find_first_key_owners(screened, key, sequence_col), key, "left"
        )
        is_duplicate = F.col(f"_stored_{key}") | (
            F.col(f"_holder_{key}") < F.col(sequence_col)
        )
        reason = reason.when(
            is_duplicate, "primary_key" if key == spec.primary_key else "unique"
        )
    reason = reason.when(F.col("_orphan"), "foreign_key")
    return joined.select(sequence_col, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def _find_first_key_owners(
    screened: DataFrame, key: str, sequence_col: str
) -> DataFrame:
    """Return the first accepted insert's sequence value for each `key` value that recurs later."""
    owner_col = f"_holder_{key}"
    first_candidate = F.min(F.when(F.col("_contender"), F.col(sequence_col)))
    return (
        screened.groupBy(key)
        .agg(first_candidate.alias(owner_col), F.max(sequence_col).alias("_last"))
        .filter(F.col(owner_col) < F.col("_last"))
        .drop("_last")
    )
