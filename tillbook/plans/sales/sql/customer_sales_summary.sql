WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
), customers AS (
    SELECT DISTINCT customer_id, customer_name, segment, city, state, region FROM sales_raw
)
SELECT customer_id, customer_name, segment, region,
       round(sum(sales), 2)::DOUBLE AS total_sales, round(sum(profit), 2)::DOUBLE AS total_profit,
       count(DISTINCT order_id) AS total_orders
FROM lines JOIN customers USING (customer_id)
GROUP BY ALL
ORDER BY 5 DESC NULLS LAST, 1, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
LIMIT 10
