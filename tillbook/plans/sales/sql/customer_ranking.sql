WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
), customers AS (
    SELECT DISTINCT customer_id, customer_name, segment, city, state, region FROM sales_raw
), totals AS (
    SELECT customer_id, round(sum(sales), 2) AS total FROM lines GROUP BY ALL
)
SELECT customer_name, total::DOUBLE AS total_sales,
       rank() OVER (ORDER BY total DESC NULLS LAST) AS rank
FROM totals JOIN customers USING (customer_id)
