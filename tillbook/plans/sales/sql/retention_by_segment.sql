WITH order_counts AS (
    SELECT customer_id, count(DISTINCT order_id) AS n_orders FROM sales_raw GROUP BY ALL
)
SELECT segment, region, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT customer_id) FILTER (n_orders = 1) AS n_single_order,
       n_single_order / n_customers AS single_share
FROM sales_raw JOIN order_counts USING (customer_id)
GROUP BY segment, region
