WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
), customers AS (
    SELECT DISTINCT customer_id, customer_name, segment, city, state, region FROM sales_raw
), largest AS (
    FROM lines QUALIFY sales = max(sales) OVER (PARTITION BY customer_id)
)
SELECT customer_id, customer_name, order_id, round(sales, 2)::DOUBLE AS max_order_sales
FROM largest JOIN customers USING (customer_id)
ORDER BY 4 DESC, 1, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 10
