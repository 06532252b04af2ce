"""Test approximate aggregates and ML models against exact results and holdout labels."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, connect_duckdb
from tillbook.functions.parsing import parse_month_day_year
from tillbook.operators.clustering import assign_clusters
from tillbook.plans.sales import export, queries
from tillbook.plans.sales.customers import aggregate_customer_metrics
from tillbook.plans.sales.repeat_purchase import (
    evaluate_predictions,
    predict_repeat_purchases,
    write_predictions,
)
from tillbook.plans.sales.tables import LINE_COLUMNS
from tillbook.plans.sales.value_groups import cluster_by_value
from tillbook.sources.tables import TableFolder

CUTOFF = date(2023, 8, 31)
ORDER_LINES_SQL = f"(SELECT DISTINCT {', '.join(LINE_COLUMNS)} FROM sales_raw WHERE customer_id IS NOT NULL)"
CUSTOMER_HISTORIES_SQL = rf"""
    SELECT customer_id, count(DISTINCT order_id) FILTER (age >= 0), min(age) FILTER (age >= 0),
           bool_or(age BETWEEN -365 AND -1)
    FROM (
        SELECT *, DATE '{CUTOFF}' - try_strptime(order_date, '%m/%d/%Y')::DATE AS age
        FROM sales_raw
        WHERE customer_id IS NOT NULL AND regexp_full_match(order_date, '\d+/\d+/\d\d\d\d')
    )
    GROUP BY customer_id
    HAVING max(age) >= 0
"""


def within_tolerance(expected):
    return pytest.approx(expected, rel=0.03, abs=1)


def compute_pairwise_auc(scores, labels):
    score_diffs = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(score_diffs).mean() + 1) / 2


def test_approx_distinct_profile_is_within_tolerance(spark, data_dir):
    conn = connect_duckdb(data_dir)
    profile = queries.approx_distinct_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == export.SCHEMA.names
    for name, non_null_count, estimate in profile:
        counts_sql = f"SELECT count({name}), count(DISTINCT {name}) FROM sales_raw"
        [exact] = conn.sql(counts_sql).fetchall()
        assert (non_null_count, estimate) == (exact[0], within_tolerance(exact[1]))


def test_approx_counts_by_region_and_category_are_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        "SELECT region, category, count(DISTINCT order_id), count(DISTINCT customer_id) "
        "FROM sales_raw GROUP BY ALL"
    )
    estimates = queries.approx_orders_by_region(spark, data_dir).collect()
    assert {r[:2]: r[2:] for r in estimates} == {
        r[:2]: within_tolerance(r[2:]) for r in exact.fetchall()
    }


def test_approx_spend_percentiles_are_within_rank_error(spark, data_dir):
    totals_sql = f"SELECT sum(sales) FROM {ORDER_LINES_SQL} WHERE sales IS NOT NULL GROUP BY customer_id"
    totals = sorted(
        float(total) for (total,) in connect_duckdb(data_dir).sql(totals_sql).fetchall()
    )
    percentiles = dict(queries.approx_spend_percentiles(spark, data_dir).collect())
    assert list(percentiles) == [10, 25, 50, 75, 90, 99]
    for pct, total in percentiles.items():
        n = len(totals)
        allowed_totals = [
            t for i, t in enumerate(totals, 1) if abs(i - n * pct / 100) <= n / 1000 + 1
        ]
        assert total in (allowed_totals or [None])


def test_repeat_purchase_histories_match_duckdb(spark, data_dir):
    predictions = queries.repeat_purchase_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in predictions],
        connect_duckdb(data_dir).sql(CUSTOMER_HISTORIES_SQL).fetchall(),
    )
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_quality_report_includes_all_customers(spark, awkward_dir):
    [metrics] = queries.repeat_purchase_quality(spark, awkward_dir).collect()
    labels = [
        row[-1]
        for row in connect_duckdb(awkward_dir).sql(CUSTOMER_HISTORIES_SQL).fetchall()
    ]
    assert metrics[:2] == pytest.approx((len(labels), np.mean(labels)))


def test_model_generalizes_to_holdout_year_without_leakage(spark, sample_dir):
    sales_df = export.read_loaded(spark, sample_dir)
    predictions_df = predict_repeat_purchases(sales_df, CUTOFF)
    holdout_pdf = predictions_df.toPandas()
    labels = holdout_pdf.ordered_again

    metrics = evaluate_predictions(predictions_df).first()
    assert metrics.asDict() == pytest.approx(
        {
            "n_customers": len(holdout_pdf),
            "true_share": labels.mean(),
            "mean_probability": holdout_pdf.probability.mean(),
            "brier_score": ((holdout_pdf.probability - labels) ** 2).mean(),
            "model_auc": compute_pairwise_auc(holdout_pdf.probability, labels),
            "recency_auc": compute_pairwise_auc(-holdout_pdf.idle_days, labels),
        }
    )
    assert metrics.model_auc > max(0.8, metrics.recency_auc - 0.01)
    assert metrics.mean_probability == pytest.approx(metrics.true_share, abs=0.05)

    history_df = sales_df.where(parse_month_day_year(sales_df.order_date) <= CUTOFF)
    history_predictions_df = predict_repeat_purchases(history_df, CUTOFF)
    assert dict(
        history_predictions_df["customer_id", "probability"].collect()
    ) == pytest.approx(dict(zip(holdout_pdf.customer_id, holdout_pdf.probability)))


@pytest.mark.parametrize(
    "start", ["2022-06-01", "2022-08-01", "2022-09-01", "2023-06-01"]
)
def test_model_meets_baseline_auc_and_is_calibrated_on_short_history(
    spark, large_sample_dir, start
):
    sales_df = export.read_loaded(spark, large_sample_dir)
    recent_df = sales_df.where(
        parse_month_day_year(sales_df.order_date) >= date.fromisoformat(start)
    )
    metrics = evaluate_predictions(predict_repeat_purchases(recent_df, CUTOFF)).first()
    assert metrics.model_auc >= metrics.recency_auc
    assert metrics.mean_probability == pytest.approx(metrics.true_share, abs=0.1)


def test_writes_predictions_and_quality_metrics(spark, awkward_dir, tmp_path):
    output = TableFolder(spark, str(tmp_path))
    write_predictions(export.read_loaded(spark, awkward_dir), CUTOFF, output)
    assert (
        output.read("quality").first().n_customers
        == output.read("predictions").count()
        > 0
    )


def test_value_groups_assign_customers_to_nearest_centroid(spark, data_dir):
    assignments = queries.customer_value_groups(spark, data_dir).collect()
    expected = connect_duckdb(data_dir).sql(
        "SELECT customer_id, count(DISTINCT order_id), coalesce(sum(sales), 0)::DOUBLE, "
        f"coalesce(avg(discount), 0) FROM {ORDER_LINES_SQL} GROUP BY ALL"
    )
    assert_same_rows([row[:4] for row in assignments], expected.fetchall())
    if not assignments:
        return

    orders, sales, discounts, cluster_ids = np.array([row[1:] for row in assignments]).T
    features = np.column_stack([np.log1p(orders), np.log1p(sales.clip(0)), discounts])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cluster_ids) == {1, 2, 3, 4}
    centroids = np.array(
        [
            features[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in (1, 2, 3, 4)
        ]
    )
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    nearest_cluster_ids = (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) + 1
    )
    assert (nearest_cluster_ids == cluster_ids).mean() >= 0.99


def test_rounding_error_in_equal_mean_discounts_does_not_split_cluster(spark):
    schema = "customer_id string, order_id string, sales int, profit int, discount decimal(18,4)"
    lines = [
        (f"C{n}", "O1", 0, 0, Decimal("0.1")) for n in range(1, 8) for _ in range(n)
    ]
    clustered_df = cluster_by_value(
        aggregate_customer_metrics(create_df(spark, schema, lines))
    )
    assert {(row.avg_discount, row.group_no) for row in clustered_df.collect()} == {
        (0.1, 1)
    }


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.1] * 5, [1]),
        ([0.1] * 3 + [0.7] * 7, [1, 2]),
        ([0] * 2000 + [1e-9, 1e-4, 1e3], [1, 2, 3, 4]),
    ],
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, values, expected):
    df = create_df(
        spark, "x double, constant double", [(value, 0.3) for value in values]
    )
    clustered_df = assign_clusters(
        df, [F.col("x"), F.col("constant")], k=4, name="number"
    )
    assert [
        row.number for row in clustered_df.distinct().orderBy("x").collect()
    ] == expected
