"""Validate order batches and determine which are accepted.

A batch is an atomic transaction: either its orders and items are inserted and stock is decremented,
or nothing changes. All checks run on the batches' *requirements*, a narrow table with one row per
batch and referenced id:

    kind           amount
    order_id       number of orders in the batch with that id; 0 if only items reference it
    item_id        number of items in the batch with that id
    customer_id    0, since the customer only has to exist
    product_id     number of units ordered
"""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.operators.admission import (
    REPLAY_LIMIT,
    find_rejected_requests,
    make_resource_key,
)
from tillbook.operators.joins import flag_matches, join_per_key
from tillbook.operators.reports import union_with_label, union_all
from tillbook.operators.rules import TableSpec, any_violation
from tillbook.plans.shop.tables import (
    ORDER_ITEMS,
    ORDERS,
    Shop,
    fill_insert_defaults,
    read_pending,
)
from tillbook.sources.scratch import materialize

ACCEPTED = "accepted"
VIOLATION_FLAGS = ("has_null", "bad_value", "key_clash", "orphan", "oversold")

_REQUIREMENT_KEY = ["kind", "id"]
_PRIMARY_KEYS = ["order_id", "item_id"]


class OrderBatches(NamedTuple):
    """Pending orders and items. `batch_id` identifies the batch and increases in arrival order."""

    orders: DataFrame
    items: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, shop_dir: str) -> "OrderBatches":
        """Read the pending batches from a shop directory."""
        return cls(
            *(read_pending(spark, shop_dir, spec) for spec in (ORDERS, ORDER_ITEMS))
        )

    def completed(self, run_date: date | None = None) -> "OrderBatches":
        """Return the batches with default values and missing dates filled in."""
        orders = fill_insert_defaults(self.orders, ORDERS, run_date)
        return OrderBatches(orders, fill_insert_defaults(self.items, ORDER_ITEMS))

    def joined(self, batch_attributes: DataFrame) -> "OrderBatches":
        """Inner-join both the orders and the items to `batch_attributes` on batch_id."""
        return OrderBatches(*(df.join(batch_attributes, "batch_id") for df in self))


def lower_stock(products: DataFrame, items: DataFrame) -> DataFrame:
    """Subtract each product's units_ordered from stock_qty, counting only positive quantities."""
    units_by_product = (
        items.filter(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_ordered"))
    )
    return (
        products.join(units_by_product, "product_id", "left")
        .withColumn("units_ordered", F.coalesce("units_ordered", F.lit(0)))
        .withColumn("stock_qty", F.col("stock_qty") - F.col("units_ordered"))
    )


def validate_batches(shop: Shop, batches: OrderBatches) -> DataFrame:
    """Validate each batch in isolation against the tables. Defaults must already be filled in.

    Returns one row per batch_id: n_orders, n_items, the `VIOLATION_FLAGS` columns and `accepted`.
    """
    return _validate_requirements(shop, _build_requirements(*batches))


def resolve_batch_outcomes(
    shop: Shop, batches: OrderBatches, replay_limit: int = REPLAY_LIMIT
) -> DataFrame:
    """Determine the outcome of applying the batches sequentially, by ascending batch_id.

    Returns one row per batch_id: outcome, n_orders and n_items. The outcome is the first violation
    among not_null, check, primary_key, foreign_key and stock, or else accepted. Only accepted
    batches make ids and stock unavailable to later ones. Defaults must already be filled in.
    """
    requirements = _build_requirements(*batches)
    tasks = {
        "screened": partial(
            materialize, _validate_requirements(shop, requirements), "screened-batches"
        ),
        "shared_ids": partial(
            materialize, _find_contested_ids(requirements), "shared-ids"
        ),
    }
    validated, contested_ids = run_concurrently(
        requirements.sparkSession, tasks
    ).values()

    claims = _build_resource_claims(
        requirements, contested_ids, shop.products, validated
    )
    rejected_batch_ids = find_rejected_requests(claims, replay_limit).toDF("batch_id")
    resolved = flag_matches(validated, rejected_batch_ids, "batch_id", "outbid")
    resolved = resolved.withColumn("accepted", F.col("accepted") & ~F.col("outbid"))

    outcome = (
        F.when(F.col("has_null"), "not_null")
        .when(F.col("bad_value"), "check")
        .when(F.col("key_clash") | F.col("id_taken"), "primary_key")
        .when(F.col("orphan"), "foreign_key")
        .when(~F.col("accepted"), "stock")
        .otherwise(ACCEPTED)
    )
    return flag_matches(
        resolved,
        _find_conflicting_batches(contested_ids, resolved),
        "batch_id",
        "id_taken",
    ).select("batch_id", outcome.alias("outcome"), "n_orders", "n_items")


def _build_requirements(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Materialize the requirements, flagging NOT NULL and CHECK violations in their source rows."""

    def unpivot_ids(df: DataFrame, spec: TableSpec, **amounts: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{kind}', {kind}, bigint({amount})" for kind, amount in amounts.items()
        )
        return df.select(
            "batch_id",
            F.expr(f"stack({len(amounts)}, {stack_args}) AS (kind, id, amount)"),
            any_violation(spec.null_faults()).alias("has_null"),
            any_violation(spec.check_faults()).alias("bad_value"),
        )

    order_requirements = unpivot_ids(orders, ORDERS, order_id="1", customer_id="0")
    item_requirements = unpivot_ids(
        items, ORDER_ITEMS, item_id="1", order_id="0", product_id="quantity"
    )
    requirements = (
        order_requirements.union(item_requirements)
        .groupBy("batch_id", *_REQUIREMENT_KEY)
        .agg(
            F.sum("amount").alias("amount"),
            F.bool_or("has_null").alias("has_null"),
            F.bool_or("bad_value").alias("bad_value"),
        )
    )
    return materialize(requirements, "batch-needs")


def _validate_requirements(shop: Shop, requirements: DataFrame) -> DataFrame:
    # Inner-join the stored ids so that Spark can broadcast whichever side is small. A batch with
    # more customer or product references than matches then refers to one that does not exist.
    stored_ids = {
        "order_id": shop.orders.select("order_id", F.lit(0)),
        "item_id": shop.order_items.select("item_id", F.lit(0)),
        "customer_id": shop.customers.select("customer_id", F.lit(0)),
        "product_id": shop.products.select("product_id", "stock_qty"),
    }
    availability = union_with_label(
        {kind: ids.toDF("id", "free") for kind, ids in stored_ids.items()}, label="kind"
    )
    matches = requirements.join(availability, _REQUIREMENT_KEY).selectExpr(
        "batch_id", "kind", "(amount > free) IS TRUE AS is_short"
    )

    kind = F.col("kind")
    amount = F.col("amount")
    exceeds_capacity = F.col("is_short")
    is_primary_key = kind.isin(_PRIMARY_KEYS)
    has_id = F.isnotnull("id")

    def any_row(condition: Column) -> Column:
        return F.count_if(condition) > 0

    def count_rows(id_kind: str) -> Column:
        return F.coalesce(F.sum(F.when(kind == id_kind, amount)), F.lit(0))

    has_unmatched_reference = F.count_if(~is_primary_key & has_id) > F.count_if(
        ~is_primary_key & exceeds_capacity.isNotNull()
    )
    return (
        union_all([requirements, matches])
        .groupBy("batch_id")
        .agg(
            count_rows("order_id").alias("n_orders"),
            count_rows("item_id").alias("n_items"),
            any_row(F.col("has_null")).alias("has_null"),
            any_row(F.col("bad_value")).alias("bad_value"),
            any_row(
                is_primary_key & (exceeds_capacity | (has_id & (amount > 1)))
            ).alias("key_clash"),
            (
                has_unmatched_reference
                | any_row(is_primary_key & has_id & (amount == 0))
            ).alias("orphan"),
            any_row(~is_primary_key & exceeds_capacity).alias("oversold"),
        )
        .withColumn("accepted", ~F.greatest(*VIOLATION_FLAGS))
    )


def _find_contested_ids(requirements: DataFrame) -> DataFrame:
    """Return the requirements for order and item ids that multiple batches try to insert."""
    requested_ids = requirements.filter(
        F.col("kind").isin(_PRIMARY_KEYS) & F.isnotnull("id") & (F.col("amount") > 0)
    )
    duplicate_ids = (
        requested_ids.groupBy(*_REQUIREMENT_KEY).count().filter(F.col("count") > 1)
    )
    return join_per_key(requested_ids, duplicate_ids.drop("count"), _REQUIREMENT_KEY)


def _build_resource_claims(
    requirements: DataFrame,
    contested_ids: DataFrame,
    products: DataFrame,
    validated: DataFrame,
) -> DataFrame:
    """Build the claims on stock and contested ids for batches that are valid in isolation."""
    stock = products.select("product_id", "stock_qty").toDF("id", "capacity")
    stock_claims = requirements.filter(F.col("kind") == "product_id").join(stock, "id")
    resource_key = make_resource_key(F.col("kind"), F.col("id"))
    return (
        stock_claims.unionByName(contested_ids.withColumn("capacity", F.lit(1)))
        .join(validated.filter("accepted").select("batch_id"), "batch_id")
        .select(F.col("batch_id").alias("request"), resource_key, "amount", "capacity")
    )


def _find_conflicting_batches(
    contested_ids: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Return the batch_id of each batch that reuses a primary key of an earlier accepted batch."""
    claimed_ids = contested_ids.join(
        resolved.filter("accepted").select("batch_id"), "batch_id"
    )
    holders = claimed_ids.select(*_REQUIREMENT_KEY, F.col("batch_id").alias("holder"))
    conflicts = contested_ids.join(holders, _REQUIREMENT_KEY).filter(
        F.col("holder") < F.col("batch_id")
    )
    return conflicts.select("batch_id").distinct()
