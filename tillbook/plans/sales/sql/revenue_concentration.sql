WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
), totals AS (
    SELECT customer_id, sum(sales) AS total FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL
), biggest AS (
    FROM totals ORDER BY total DESC NULLS LAST LIMIT 10
)
SELECT (SELECT sum(total) FROM biggest)::DOUBLE AS top_sales, sum(sales)::DOUBLE AS all_sales,
       (SELECT sum(total) FROM biggest) / nullif(sum(sales), 0) AS share
FROM lines
