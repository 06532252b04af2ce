WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
), customers AS (
    SELECT DISTINCT customer_id, customer_name, segment, city, state, region FROM sales_raw
)
SELECT customer_name, segment, round(sum(sales), 2)::DOUBLE AS total_sales,
       rank() OVER (ORDER BY round(sum(sales), 2) NULLS FIRST) AS low_rank
FROM lines JOIN customers USING (customer_id)
GROUP BY customer_id, customer_name, segment
ORDER BY 4, 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 5
