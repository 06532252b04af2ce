WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
)
SELECT customer_id, round(total, 2)::DOUBLE AS total_sales
FROM (SELECT customer_id, sum(sales) AS total FROM lines GROUP BY ALL)
QUALIFY total * count(total) OVER () > sum(total) OVER ()
ORDER BY 2 DESC, 1 NULLS FIRST
LIMIT 10
