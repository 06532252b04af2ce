WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
)
SELECT order_id, customer_id, product_id, round(lines.sales, 2)::DOUBLE AS sales
FROM lines
QUALIFY lines.sales * count(lines.sales) OVER () > sum(lines.sales) OVER ()
ORDER BY 4 DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 10
