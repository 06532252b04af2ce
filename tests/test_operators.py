"""Test the generic operators against native Spark windows and joins and hand-computed results."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    MANY_PARTITIONS,
    get_executed_plan,
    create_df,
    collect_in_order,
    collect_sorted,
)
from tillbook.operators import cleaning, joins, ordering, profiling, rules
from tillbook.operators.averages import exceeds_mean
from tillbook.operators.components import connected_components
from tillbook.plans.shop.tables import CUSTOMERS, ORDERS
from tillbook.session import settings


@pytest.fixture
def skewed(spark):
    """Yield a multi-partition DataFrame with two hot keys and many tied values."""
    rng = random.Random(0)
    groups = ["hot"] * 12 + [None] * 9 + list("abcxyz")
    values = [5] * 20 + [None] * 9 + list(range(-9, 30))
    rows = [(i, rng.choice(groups), rng.choice(values)) for i in range(600)]
    with settings(spark, MANY_PARTITIONS):
        yield create_df(
            spark, "id bigint, kind string, value bigint", rows
        ).repartition(5)


@pytest.mark.parametrize("per", [[], ["kind"], ["kind", "value"]])
def test_running_totals_and_row_numbers_match_native_window(skewed, per):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*per).orderBy(*order_by)

    totals_df = ordering.with_running_totals(
        skewed, order_by, {"sum": F.col("value")}, per
    )
    numbered_df = ordering.with_row_numbers(skewed, "number", order_by, per)

    expected_sum = F.coalesce(F.sum("value").over(window), F.lit(0))
    assert collect_sorted(totals_df) == collect_sorted(skewed.select("*", expected_sum))
    assert collect_sorted(numbered_df) == collect_sorted(
        skewed.select("*", F.row_number().over(window))
    )


def test_row_numbering_splits_hot_key_across_partitions(skewed):
    numbered_df = ordering.with_row_numbers(skewed, "number", ["id"], per=["kind"])
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.kind == "hot"}) > 1


def test_ranks_match_native_window(skewed):
    window = Window.orderBy(F.desc("value"))
    expected_df = skewed.select("*", F.rank().over(window), F.dense_rank().over(window))

    assert collect_sorted(ordering.with_ranks(skewed, "value")) == collect_sorted(
        expected_df
    )
    top_k_df = ordering.top_k_with_ranks(skewed, F.desc("value"), ["id"], k=25)
    assert (
        collect_in_order(top_k_df)
        == collect_in_order(expected_df.orderBy(F.desc("value"), "id"))[:25]
    )


@pytest.mark.parametrize(
    "condition", ["true", "value = 5", "value IS NULL", "id < 3", "id < 0"]
)
def test_sort_and_rank_handles_ties_across_partitions(skewed, condition):
    df = skewed.filter(condition)
    expected_df = df.select("*", F.rank().over(Window.orderBy(F.desc("value"))))

    ranked_df = ordering.sort_and_rank(df, "value", ["id"])

    assert ranked_df.columns == [*df.columns, "rank"]
    assert collect_in_order(ranked_df) == collect_in_order(
        expected_df.orderBy(F.desc("value"), "id")
    )


def test_sort_and_rank_uses_one_range_shuffle_and_splits_skewed_value(skewed):
    ranked_df = ordering.sort_and_rank(skewed, "value", ["id"])
    plan = get_executed_plan(ranked_df)
    assert plan.count("Exchange rangepartitioning") == 1 and "SortMergeJoin" not in plan
    rows = ranked_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.value == 5}) > 1


def test_connected_components_on_long_path_and_star_graph(spark):
    path = random.Random(2).sample(range(100, 300), 200)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(10, 60)),
        (5, 5),
        (4, None),
    ]
    with settings(spark, MANY_PARTITIONS):
        roots_df = connected_components(
            create_df(spark, "a bigint, b bigint", edges * 2)
        )
    expected = [(node, 10) for node in [*range(11, 60), 99]] + [
        (n, 100) for n in range(101, 300)
    ]
    assert collect_sorted(roots_df) == expected


def test_head_and_tail(skewed):
    assert [row.id for row in ordering.head_rows(skewed, ["id"], 3).collect()] == [
        0,
        1,
        2,
    ]
    assert [row.id for row in ordering.tail_rows(skewed, ["id"], 3).collect()] == [
        597,
        598,
        599,
    ]
    assert ordering.head_rows(skewed).count() == 5


def test_outer_joins_match_native_joins_with_null_and_duplicate_keys(spark, skewed):
    parents = [("hot", 1), ("a", 2), ("a", 3), ("alone", 4), (None, 5)]
    parents = create_df(spark, "kind string, parent int", parents)
    for join, how in (joins.left_join_children, "left"), (
        joins.full_join_children,
        "full",
    ):
        assert collect_sorted(join(parents, skewed, "kind")) == collect_sorted(
            parents.join(skewed, "kind", how)
        )


@pytest.mark.parametrize(
    ("values", "n_above"),
    [
        (["0.1"] * 3, 0),
        (["1"] * 999 + ["0.9999"], 999),
        (["1"] * 999 + ["1.0001"], 1),
        (["-1"] * 999 + ["-1.0001"], 999),
        ([], 0),
    ],
)
def test_exceeds_mean_is_exact(spark, values, n_above):
    df = create_df(
        spark, "value decimal(18,4)", [(None,), *((Decimal(v),) for v in values)]
    )
    assert df.filter(exceeds_mean(df, "value")).count() == n_above


def test_exceeds_mean_supports_integers(spark):
    assert collect_sorted(
        spark.range(4).filter(exceeds_mean(spark.range(4), "id"))
    ) == [(2,), (3,)]


def test_profiling_handles_nan_and_special_characters_in_column_names(spark):
    rows = [(None, float("nan")), (None, float("nan")), ("", None), ("NaN", 1.0)]
    df = create_df(spark, "`Sub-Category.1` string, `a``b` double", rows)
    assert collect_in_order(profiling.null_counts(df)) == [
        ("Sub-Category.1", 2),
        ("a`b", 3),
    ]
    assert collect_in_order(profiling.table_shape(df)) == [(4, 2)]
    assert collect_in_order(profiling.duplicate_count(df)) == [(1,)]
    assert collect_in_order(profiling.duplicate_count(df.limit(0))) == [(0,)]


def test_approx_distinct_profile_counts_empty_strings_but_not_nulls(spark):
    small_df = create_df(
        spark, "`a.b` string", [("",), ("a",), ("A",), ("a",), (None,)]
    )
    assert collect_in_order(profiling.approx_distinct_profile(small_df)) == [
        ("a.b", 4, 3)
    ]
    large_df = spark.range(0, 600_000, numPartitions=12).select(
        (F.col("id") % 400_000).alias("n")
    )
    expected = ("n", 600_000, pytest.approx(400_000, rel=0.02))
    assert collect_in_order(profiling.approx_distinct_profile(large_df)) == [expected]


def test_single_nonconforming_value_widens_inferred_type(spark):
    columns = {
        ("whole", "bigint"): [" +1 ", None, str(-(2**63))],
        ("too long", "double"): ["1", "2", str(2**63)],
        ("with.point", "double"): ["1", "2.", "3"],
        ("none", "double"): [None, None, None],
        ("junk", "string"): ["1", "2.5", "3d"],
    }
    schema = ", ".join(f"`{name}` string" for name, _ in columns)
    df = create_df(spark, schema, list(zip(*columns.values())))
    assert collect_sorted(profiling.infer_types(df)) == [
        (i, *c) for i, c in enumerate(columns, 1)
    ]
    typed_df = cleaning.with_inferred_types(df)
    assert (typed_df.dtypes, typed_df.first()) == (
        list(columns),
        (1, 1.0, 1.0, None, "1"),
    )
    assert (
        collect_sorted(profiling.infer_types(df.limit(0)).select("data_type"))
        == [("double",)] * 5
    )


def test_fill_missing_skips_numeric_columns_unless_specified(spark):
    df = create_df(spark, "text string, number int", [(None, None), ("", 1)])
    assert collect_in_order(cleaning.fill_missing(df, "?")) == [("?", None), ("", 1)]
    assert collect_in_order(cleaning.fill_missing(df, "?", ["number"])) == [
        (None, "?"),
        ("", "1"),
    ]


def test_rename_columns(spark):
    df = create_df(spark, "`Row ID` int, `Sub-Category` int, `sub category` int", [])
    assert cleaning.rename_columns(df.drop("sub category")).columns == [
        "row_id",
        "sub_category",
    ]
    with pytest.raises(ValueError, match="same name"):
        cleaning.rename_columns(df)


def test_apply_defaults_fills_missing_columns_and_preserves_explicit_nulls(spark):
    incoming_df = create_df(spark, "order_id bigint, status string", [(1, None)])
    defaulted_df = rules.apply_defaults(incoming_df.drop("status"), ORDERS)
    explicit_null_df = rules.apply_defaults(incoming_df, ORDERS)
    assert (defaulted_df.first().status, explicit_null_df.first().status) == (
        "Pending",
        None,
    )
    assert ("orders.status", 1, 1) in collect_sorted(
        rules.check_not_null(explicit_null_df, ORDERS)
    )


def test_check_predicates_is_empty_without_check_constraints(spark):
    df = rules.apply_defaults(create_df(spark, "customer_id bigint", [(1,)]), CUSTOMERS)
    assert collect_sorted(rules.check_predicates(df, CUSTOMERS)) == []
