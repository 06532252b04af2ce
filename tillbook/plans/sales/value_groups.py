"""Customer segmentation for loyalty and discount campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.clustering import assign_clusters
from tillbook.plans.sales.customers import CUSTOMER_ID, drop_null_customer_ids
from tillbook.sources.scratch import materialize


def cluster_by_value(metrics: DataFrame, k: int = 4) -> DataFrame:
    """Cluster customers into `k` groups by order count, spend and discount; group 1 spends least.

    Order count and spend are log-transformed so that a few very large customers do not take up
    most of the clusters.
    """
    customers = drop_null_customer_ids(metrics).select(
        CUSTOMER_ID,
        F.col("total_orders").alias("n_orders"),
        F.coalesce(F.col("total_sales").cast("double"), F.lit(0.0)).alias(
            "total_sales"
        ),
        F.coalesce(F.col("avg_discount").cast("double"), F.lit(0.0)).alias(
            "avg_discount"
        ),
    )
    log_spend = F.log1p(F.greatest("total_sales", F.lit(0.0)))
    features = [log_spend, F.log1p("n_orders"), F.col("avg_discount")]
    return assign_clusters(
        materialize(customers, "customer-values"), features, k, "group_no"
    )
