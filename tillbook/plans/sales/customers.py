"""Customer sales metrics and rankings.

The analyses take `figures`, the output of `aggregate_customer_metrics` with one row per customer id,
so the order lines are aggregated once and never joined to the customers table.

The customers table has one row per address. `regional_summary`, `top_with_profit`,
`bottom_customers` and `ranking` count a customer once per row, matching the fan-out of a join on the
id alone. Pass them `deduplicate_customers(customers)` to avoid double counting, or use `scorecard`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide, round_to_cents
from tillbook.operators.averages import exceeds_mean
from tillbook.operators.joins import join_distinct_lookup, join_per_key
from tillbook.operators.ordering import (
    first_per_key,
    sort_and_rank,
    top_k,
    top_k_with_ranks,
    with_ranks,
    with_running_totals,
)
from tillbook.operators.reports import union_all
from tillbook.sources.scratch import materialize

CUSTOMER_ID = "customer_id"

_SUM_COLUMNS = ("total_sales", "total_profit")


def aggregate_customer_metrics(lines: DataFrame) -> DataFrame:
    """Aggregate exact, unrounded metrics by customer id. Lines with a null id form one group.

    Spark prunes the aggregates that a downstream analysis does not use.
    """
    return lines.groupBy(CUSTOMER_ID).agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count_distinct("order_id").alias("total_orders"),
        F.max("sales").alias("max_sale"),
        F.try_divide(F.sum("discount"), F.count("discount")).alias("avg_discount"),
    )


def drop_null_customer_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null customer id."""
    return df.filter(F.col(CUSTOMER_ID).isNotNull())


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Keep the first row per non-null id, ordered by region, state, city, name and segment, nulls last."""
    sort_columns = ("region", "state", "city", "customer_name", "segment")
    return first_per_key(
        drop_null_customer_ids(customers),
        [CUSTOMER_ID],
        [F.asc_nulls_last(name) for name in sort_columns],
    )


def top_customers(figures: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` (id, name) pairs by rounded total sales, with their rank."""
    named_totals = _join_customer_names(_rounded_totals(figures), customers)
    top_rows = top_k_with_ranks(
        named_totals, F.desc("total_sales"), ["customer_name"], k
    )
    return top_rows.select("customer_name", "total_sales", "rank")


def top_ranks(figures: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` customer ids by rounded total sales, with rank and dense rank."""
    return top_k_with_ranks(
        _rounded_totals(figures), F.desc("total_sales"), [CUSTOMER_ID], k
    )


def ranking(figures: DataFrame, customers: DataFrame) -> DataFrame:
    """Return every customer row with its id's rounded total sales, ordered by rank."""
    # The row hash salts the sort key so that an id with many addresses can be split across tasks.
    names = drop_null_customer_ids(customers).select(
        CUSTOMER_ID, "customer_name", F.xxhash64("*").alias("variant")
    )
    named_totals = join_per_key(names, _rounded_totals(figures), CUSTOMER_ID)
    ranked = sort_and_rank(
        named_totals.drop(CUSTOMER_ID), "total_sales", ["customer_name", "variant"]
    )
    return ranked.select("customer_name", "total_sales", "rank")


def ranking_by_id(figures: DataFrame) -> DataFrame:
    """Return every customer id with its rounded total_sales and rank, ordered by rank."""
    ranked = sort_and_rank(
        _rounded_totals(drop_null_customer_ids(figures)), "total_sales", [CUSTOMER_ID]
    )
    return ranked.select(CUSTOMER_ID, "total_sales", "rank")


def regional_summary(
    figures: DataFrame, customers: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` (id, name, segment, region) groups by sales, with profit and order count."""
    group_columns = ["customer_name", "segment", "region"]
    totals = _fanout_totals(figures, customers, group_columns)
    return top_k(totals, [F.desc("total_sales"), CUSTOMER_ID, *group_columns], k)


def top_with_profit(figures: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` (id, name, segment) groups by sales, with profit and rank."""
    group_columns = ["customer_name", "segment"]
    totals = _fanout_totals(figures, customers, group_columns)
    top_rows = top_k_with_ranks(
        totals, F.desc("total_sales"), [*group_columns, "total_profit"], k
    )
    return top_rows.select(*group_columns, "total_sales", "total_profit", "rank")


def bottom_customers(figures: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """Return the bottom `k` (id, name, segment) groups by sales. Null totals sort first."""
    group_columns = ["customer_name", "segment"]
    bottom_rows = top_k_with_ranks(
        _fanout_totals(figures, customers, group_columns),
        "total_sales",
        group_columns,
        k,
    )
    return bottom_rows.select(
        *group_columns, "total_sales", F.col("rank").alias("low_rank")
    )


def top_above_average(figures: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` customer ids with above-average sales, comparing unrounded totals."""
    above_average = figures.filter(exceeds_mean(figures, "total_sales"))
    return top_k(
        _rounded_totals(above_average), [F.desc("total_sales"), CUSTOMER_ID], k
    )


def all_above_average(figures: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers with above-average sales, comparing rounded totals, in descending order."""
    totals = _rounded_totals(figures)
    named_totals = _join_customer_names(
        totals.filter(exceeds_mean(totals, "total_sales")), customers
    )
    return named_totals.orderBy(
        F.desc("total_sales"), "customer_name", CUSTOMER_ID
    ).drop(CUSTOMER_ID)


def single_order_customers(figures: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers with exactly one order, sorted by name."""
    single_order_ids = figures.filter(F.col("total_orders") == 1).select(
        CUSTOMER_ID, "total_orders"
    )
    return (
        _join_customer_names(single_order_ids, customers)
        .orderBy("customer_name", CUSTOMER_ID)
        .drop(CUSTOMER_ID)
    )


def highest_sales(figures: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer name with its id's rounded maximum line sales, in descending order."""
    max_sales = figures.select(
        CUSTOMER_ID, round_to_cents("max_sale").alias("highest_order_value")
    )
    sort_order = [F.desc("highest_order_value"), "customer_name", CUSTOMER_ID]
    return (
        _join_customer_names(max_sales, customers)
        .orderBy(*sort_order)
        .drop(CUSTOMER_ID)
    )


def scorecard(figures: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per id with totals (no fan-out), rank, dense_rank and an above_average sales flag."""
    rounded_sums = [round_to_cents(name).alias(name) for name in _SUM_COLUMNS]
    scorecards = deduplicate_customers(customers).join(figures, CUSTOMER_ID)
    scorecards = scorecards.select(
        CUSTOMER_ID, "customer_name", "segment", "region", *rounded_sums, "total_orders"
    )
    scorecards = materialize(scorecards, "scorecards")
    is_above_average = F.coalesce(exceeds_mean(scorecards, "total_sales"), F.lit(False))
    return with_ranks(scorecards, "total_sales").withColumn(
        "above_average", is_above_average
    )


def revenue_curve(figures: DataFrame) -> DataFrame:
    """Return cumulative customer and sales shares for each id with positive sales.

    The shares include all customers whose total is at or above that id's total.
    """
    customer_totals = (
        drop_null_customer_ids(figures)
        .filter(F.col("total_sales") > 0)
        .select(CUSTOMER_ID, "total_sales")
    )
    customer_totals = materialize(customer_totals, "buyers")
    running_totals = with_running_totals(
        customer_totals.groupBy("total_sales").count(),
        order_by=[F.desc("total_sales")],
        totals={
            "customers": F.col("count"),
            "sales": F.col("count") * F.col("total_sales"),
        },
    )
    grand_totals = F.struct(
        F.count("*").alias("customers"), F.sum("total_sales").alias("sales")
    )
    grand_totals = customer_totals.agg(grand_totals).scalar()
    shares = running_totals.select(
        "total_sales",
        safe_divide(F.col("customers"), grand_totals["customers"]).alias(
            "customer_share"
        ),
        safe_divide(F.col("sales"), grand_totals["sales"]).alias("sales_share"),
    )
    return join_per_key(customer_totals, shares, "total_sales")


def revenue_concentration(figures: DataFrame, k: int = 10) -> DataFrame:
    """Return a single row with the top `k` customers' sales, overall sales and their ratio."""
    # Mask the total of the null customer id instead of filtering it out: a filter would be pushed
    # down to the scan, and the two sums could no longer share one pass over the lines.
    totals = figures.select(
        F.when(F.col(CUSTOMER_ID).isNotNull(), F.col("total_sales")).alias("top_sales")
    )
    combined = union_all(
        [top_k(totals, [F.desc("top_sales")], k), figures.select("total_sales")]
    )
    top_sales = F.sum("top_sales")
    all_sales = F.sum("total_sales")
    return combined.agg(
        top_sales.alias("top_sales"),
        all_sales.alias("all_sales"),
        safe_divide(top_sales, all_sales).alias("share"),
    )


def spend_percentiles(
    figures: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of total sales per customer, with a relative rank error of 1 / `accuracy`."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        F.col("total_sales").cast("double"), fractions, accuracy
    )
    percentile_structs = [
        F.struct(
            F.lit(percentile).cast("bigint").alias("pct"),
            F.get(quantiles, i).alias("total_sales"),
        )
        for i, percentile in enumerate(percentiles)
    ]
    return (
        drop_null_customer_ids(figures)
        .agg(F.array(*percentile_structs).alias("rows"))
        .select(F.inline("rows"))
    )


def _rounded_totals(figures: DataFrame) -> DataFrame:
    return figures.select(
        CUSTOMER_ID, round_to_cents("total_sales").alias("total_sales")
    )


def _join_customer_names(df: DataFrame, customers: DataFrame) -> DataFrame:
    return join_distinct_lookup(df, customers, CUSTOMER_ID, ["customer_name"])


def _fanout_totals(
    figures: DataFrame, customers: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute totals by id and `group_columns` as if order lines were joined to the customers table.

    Multiplying by the customer row count gives the same sums without running the fan-out join.
    """
    group_counts = (
        drop_null_customer_ids(customers).groupBy(CUSTOMER_ID, *group_columns).count()
    )
    rounded_sums = [
        round_to_cents(F.col(name) * F.col("count")).alias(name)
        for name in _SUM_COLUMNS
    ]
    return join_per_key(group_counts, figures, CUSTOMER_ID).select(
        CUSTOMER_ID, *group_columns, *rounded_sums, "total_orders"
    )
