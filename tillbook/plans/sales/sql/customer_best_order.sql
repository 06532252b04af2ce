WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
)
SELECT customer_id, order_id, sum(sales)::DOUBLE AS order_sales, count(*) AS n_lines
FROM lines
WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY customer_id, order_id
QUALIFY sum(sales) = max(sum(sales)) OVER (PARTITION BY customer_id)
