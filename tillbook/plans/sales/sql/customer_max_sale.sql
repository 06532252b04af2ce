WITH names AS (
    SELECT DISTINCT customer_id, customer_name FROM sales_raw
)
SELECT customer_name, round(max(sales), 2)::DOUBLE AS highest_order_value
FROM names JOIN (SELECT customer_id, sales FROM sales_raw) USING (customer_id)
GROUP BY customer_id, customer_name
