WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
), names AS (
    SELECT DISTINCT customer_id, customer_name FROM sales_raw
), totals AS (
    SELECT customer_id, round(sum(sales), 2) AS total FROM lines GROUP BY ALL
), above AS (
    FROM totals QUALIFY total * count(total) OVER () > sum(total) OVER ()
)
SELECT customer_name, total::DOUBLE AS total_sales FROM above JOIN names USING (customer_id)
