"""First-come, first-served admission control for requests that need multiple limited resources.

Requests are processed in arrival order. A request is granted if all its claims fit the remaining
capacity, which it then consumes; a rejected request consumes nothing. Examples include inserts
competing for unique ids and emails, and orders competing for stock.

The result is identical to sequential processing, but is computed in bulk:

- A resource with capacity for all its claims cannot cause a rejection, so those claims are dropped.
- A request is granted if it fits even when all earlier requests are granted.
- A request is rejected if it does not fit after counting only the earlier requests for one unit of
  one resource, since those are always granted while capacity remains.
- Requests that are not transitively connected by contested resources are independent. Pending
  requests are therefore split into conflict groups, which are replayed in parallel, each in order.

A task replays a bounded number of a group's earliest claims. Further iterations are needed only
when a single group exceeds that limit.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType

from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_per_key
from tillbook.operators.ordering import with_running_totals
from tillbook.operators.reports import union_all
from tillbook.sources.scratch import materialize
from tillbook.workers import prepare_workers

# Maximum claims per group in one replay. This many take a few seconds, less than a bulk pass.
REPLAY_LIMIT = 500_000

_CLAIM_COLUMNS = ("group", "request", "resource", "amount", "capacity")


def make_resource_key(kind: Column, value: Column) -> Column:
    """Build a `resource` key, prefixed with `kind` so values of different kinds do not collide."""
    return F.concat_ws(":", kind, value.cast("string")).alias("resource")


def find_rejected_requests(
    claims: DataFrame, replay_limit: int = REPLAY_LIMIT
) -> DataFrame:
    """Return the rejected `request` values. All other requests are granted.

    Args:
        claims: One row per request and resource: `request`, which sorts in arrival order, a string
            `resource` key, a positive integer `amount`, and the resource's `capacity`.
        replay_limit: Maximum number of claims per group to replay in one task.
    """
    decisions = []

    def apply_decisions(pending_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
        decisions.append(materialize(decisions_df, "verdicts"))
        return _materialize_contested_claims(
            pending_df.join(decisions[-1], "request", "left")
        )

    initial_columns = {"granted": F.lit(None).cast("boolean"), "group": F.lit(0)}
    pending_df = _materialize_contested_claims(claims.withColumns(initial_columns))
    if (n_pending := pending_df.count()) > replay_limit:
        pending_df = apply_decisions(
            pending_df, _resolve_decidable_requests(pending_df)
        )
        if pending_df.count() > replay_limit:
            pending_df = _assign_conflict_groups(pending_df)
        while (n_pending := pending_df.count()) > replay_limit:
            replayed_df = _replay(_take_earliest_requests(pending_df, replay_limit))
            pending_df = apply_decisions(
                pending_df,
                replayed_df.union(_resolve_decidable_requests(pending_df)).distinct(),
            )
    decisions.append(
        _replay(pending_df)
        if n_pending > replay_limit // 10
        else _replay_on_driver(pending_df)
    )
    return materialize(
        union_all(decisions).where(~F.col("granted")).select("request"), "refused"
    )


def _materialize_contested_claims(claims: DataFrame) -> DataFrame:
    """Materialize pending claims (`granted` is null) on resources whose demand exceeds capacity.

    Each resource's capacity is reduced by the amount already granted.
    """
    is_pending = F.isnull("granted")
    demand = F.sum(F.when(is_pending, F.col("amount")))
    allocated = F.sum(F.when(F.col("granted"), F.col("amount")).otherwise(0))
    contested_df = (
        claims.groupBy("resource")
        .agg(demand.alias("demand"), (F.max("capacity") - allocated).alias("capacity"))
        .where(F.col("demand") > F.col("capacity"))
        .drop("demand")
    )
    pending_df = claims.where(is_pending).select(
        "group", "request", "resource", "amount"
    )
    return materialize(
        join_per_key(pending_df, contested_df, "resource"), "contested-claims"
    )


def _resolve_decidable_requests(pending_df: DataFrame) -> DataFrame:
    """Return `(request, granted)` where no replay is needed, including each group's first request."""
    amount = F.col("amount")
    capacity = F.col("capacity")
    requests_df = pending_df.groupBy("request").agg(
        F.bool_and(amount <= capacity).alias("is_possible"),
        (F.sum(amount) == 1).cast("int").alias("single_unit"),
    )
    cumulative_df = with_running_totals(
        join_per_key(pending_df, requests_df, "request"),
        order_by=["request"],
        totals={
            "demand": F.when(F.col("is_possible"), amount),
            "singles": F.col("single_unit"),
        },
        per=["resource"],
    )
    never_fits = F.col("singles") - F.col("single_unit") + amount > capacity
    always_fits = F.col("demand") <= capacity
    decision = F.when(F.bool_or(never_fits), False).when(F.bool_and(always_fits), True)
    return (
        cumulative_df.groupBy("request")
        .agg(decision.alias("granted"))
        .where(F.isnotnull("granted"))
    )


def _assign_conflict_groups(pending_df: DataFrame) -> DataFrame:
    """Set each claim's `group` to the earliest request in its connected component."""
    first_requests_df = pending_df.groupBy("resource").agg(
        F.min("request").alias("first")
    )
    edges_df = join_per_key(pending_df, first_requests_df, "resource").select(
        "request", "first"
    )
    components_df = pending_df.join(
        connected_components(edges_df).toDF("request", "root"), "request", "left"
    )
    grouped_df = components_df.withColumn("group", F.coalesce("root", "request")).drop(
        "root"
    )
    return materialize(grouped_df, "grouped-claims")


def _take_earliest_requests(pending_df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the earliest claims per group, without splitting a request."""
    requests_df = pending_df.groupBy("group", "request").count()
    cumulative_df = with_running_totals(
        requests_df, ["request"], {"reached": F.col("count")}, per=["group"]
    )
    return pending_df.join(
        cumulative_df.where(F.col("reached") <= limit).select("request"), "request"
    )


def _replay(claims: DataFrame) -> DataFrame:
    """Process each group's bounded set of claims sequentially and return `(request, granted)`."""

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decide_in_order(batches, arrow_schema)

    prepare_workers(claims.sparkSession)
    arrow_schema = to_arrow_schema(schema := _decision_schema(claims))
    sorted_df = (
        claims.select(*_CLAIM_COLUMNS)
        .repartition("group")
        .sortWithinPartitions("group", "request")
    )
    return sorted_df.mapInArrow(replay_partition, schema)


def _replay_on_driver(claims: DataFrame) -> DataFrame:
    """Replay claims on the driver, for small inputs where Python worker startup would dominate."""
    sorted_table = (
        claims.select(*_CLAIM_COLUMNS)
        .toArrow()
        .sort_by([(k, "ascending") for k in _CLAIM_COLUMNS[:2]])
    )
    arrow_schema = to_arrow_schema(_decision_schema(claims))
    decisions = _decide_in_order(sorted_table.to_batches(), arrow_schema)
    return claims.sparkSession.createDataFrame(
        pa.Table.from_batches(decisions, arrow_schema)
    )


def _decision_schema(claims: DataFrame) -> StructType:
    return StructType([claims.schema["request"], StructField("granted", BooleanType())])


def _decide_in_order(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def iter_decisions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, key=itemgetter(0)):
            remaining = {}
            for request, claims in groupby(group, key=itemgetter(1)):
                updated = {
                    resource: remaining.get(resource, capacity) - amount
                    for *_, resource, amount, capacity in claims
                }
                if is_granted := min(updated.values()) >= 0:
                    remaining.update(updated)
                yield request, is_granted

    decisions = iter_decisions(
        chain.from_iterable(
            zip(
                *(
                    values.to_numpy(zero_copy_only=False).tolist()
                    for values in batch.columns
                )
            )
            for batch in batches
        )
    )
    while chunk := list(islice(decisions, 10_000)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)
