"""Test the physical plan properties required to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, create_df
from tillbook.catalog import get_builtin_queries
from tillbook.operators import inserts, joins
from tillbook.operators.ordering import first_per_key
from tillbook.plans.sales.lines import largest_orders_per_customer
from tillbook.plans.shop.batches import OrderBatches
from tillbook.plans.shop.order_book import OrderBook
from tillbook.plans.shop.tables import ORDERS, read_shop, read_pending
from tillbook.session import settings

# Adaptive query execution (AQE) thresholds, scaled down from hundreds of MB to suit the test data.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}

LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "16k"}


def get_initial_plan(df):
    """Return the physical plan before execution.

    AQE may switch to a broadcast join later, but only after the shuffle has run.
    """
    return df._jdf.queryExecution().executedPlan().toString()


def get_query_plan(spark, data_dir, query_name):
    return get_executed_plan(get_builtin_queries()[query_name](spark, data_dir))


@pytest.mark.parametrize(
    "join",
    [
        lambda parent_df, child_df: joins.left_join_children(
            parent_df, child_df, "key"
        ),
        lambda parent_df, child_df: joins.full_join_children(
            parent_df, child_df, "key"
        ),
        lambda parent_df, child_df: joins.flag_matches(
            child_df, parent_df, "key", "found"
        ),
        lambda parent_df, child_df: joins.join_per_key(
            child_df, parent_df.distinct(), "key"
        ),
    ],
    ids=["left", "full", "flag", "aggregate"],
)
def test_hot_key_triggers_skew_join(spark, join):
    parent_df = create_df(
        spark, "key bigint", [(None,), *((key,) for key in range(1000))]
    )
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 1100).alias("key")
    child_df = spark.range(0, 60_000, numPartitions=8).select(
        key, F.md5(F.hex("id")).alias("text")
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(join(parent_df, child_df))


def test_non_nullable_hot_key_triggers_skew_join(spark):
    df = spark.range(0, 60_000, numPartitions=8)
    df = df.select(
        F.least("id", F.lit(40_000)).alias("key"), F.md5(F.hex("id")).alias("text")
    )
    assert not df.schema["key"].nullable
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = joins.join_per_key(df, df.groupBy("key").count(), "key")
        assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    ("name", "pushed_filter"),
    [
        ("filter_year", "GreaterThanOrEqual(join_date,2024-01-01)"),
        ("filter_equals", "EqualTo(status,Delivered)"),
        ("filter_conjunction", "GreaterThan(unit_price,2000.00)"),
        ("filter_range_excluding", "LessThanOrEqual(order_date,2024-08-25)"),
        ("top_products_per_category", "EqualTo(status,Delivered)"),
    ],
)
def test_predicates_are_pushed_down(spark, awkward_dir, name, pushed_filter):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed_filter in get_query_plan(spark, awkward_dir, name)


def test_unused_columns_are_pruned(spark, awkward_dir):
    plan = get_query_plan(spark, awkward_dir, "customer_max_sale")
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "customer_id:string,customer_name:string",
        "customer_id:string,sales:decimal(18,4)",
    }


def test_rank_filter_runs_before_category_shuffle(spark, awkward_dir):
    plan = get_query_plan(spark, awkward_dir, "top_products_per_category")
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_first_per_key_uses_partial_window_group_limit(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    plan = get_executed_plan(first_per_key(df, ["key"], ["id"]))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_largest_orders_per_customer_uses_skew_join_and_keeps_ties(spark):
    lines_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'walk-in', string(id)) AS customer_id",
        "md5(string(id)) AS order_id",
        "9.99 AS sales",
    )
    with settings(spark, LARGE_TABLE_CONF):
        largest_orders_df = largest_orders_per_customer(lines_df)
        assert "skew=true" in get_executed_plan(largest_orders_df)
        assert largest_orders_df.count() == 60_000


def test_row_number_per_group_uses_one_shuffle(spark, sample_dir):
    assert (
        get_query_plan(spark, sample_dir, "row_number_per_group").count("Exchange") == 1
    )


def test_small_insert_does_not_shuffle_existing_tables(
    spark, awkward_dir, large_sample_dir, monkeypatch
):
    shop = read_shop(spark, large_sample_dir)
    pending_df = read_pending(spark, awkward_dir, ORDERS)
    plans = []

    def capture_plan(df, _label):
        plans.append(get_initial_plan(df))
        return df

    monkeypatch.setattr(inserts, "materialize", capture_plan)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        inserts.find_rejected_inserts(
            pending_df, ORDERS, "insert_id", shop.orders, shop._asdict()
        )
    assert len(re.findall("BroadcastHashJoin .* LeftSemi", plans[0])) == 2


def test_small_read_back_does_not_shuffle_existing_orders(
    spark, awkward_dir, large_sample_dir, tmp_path
):
    batches = OrderBatches.read(spark, awkward_dir)
    existing_orders_df = read_shop(spark, large_sample_dir).orders.withColumn(
        "order_id", -F.col("order_id")
    )
    order_book = OrderBook.open(
        read_shop(spark, awkward_dir)._replace(orders=existing_orders_df), str(tmp_path)
    )
    order_book = order_book.place(batches)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert re.search(
            "BroadcastHashJoin .* LeftSemi",
            get_initial_plan(order_book.read_back(batches)),
        )


@pytest.mark.parametrize(
    "name", ["top_customers", "rank_and_dense_rank", "row_number_preview"]
)
def test_top_k_queries_apply_limit_before_window(spark, awkward_dir, name):
    plan = get_query_plan(spark, awkward_dir, name)
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")
    assert "Exchange SinglePartition" not in plan


@pytest.mark.parametrize("name", ["revenue_concentration", "groups_above_average"])
def test_customer_totals_exchange_is_reused(spark, awkward_dir, name):
    assert "ReusedExchange" in get_query_plan(spark, awkward_dir, name)
