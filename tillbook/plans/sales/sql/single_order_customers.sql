WITH names AS (
    SELECT DISTINCT customer_id, customer_name FROM sales_raw
)
SELECT customer_name, count(DISTINCT order_id) AS total_orders
FROM names JOIN (SELECT customer_id, order_id FROM sales_raw) USING (customer_id)
GROUP BY customer_id, customer_name
HAVING min(order_id) = max(order_id)
