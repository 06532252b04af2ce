WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
), totals AS (
    SELECT customer_id, sum(sales) AS total FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, total::DOUBLE AS total_sales,
       cume_dist() OVER (ORDER BY total DESC) AS customer_share,
       sum(total) OVER (ORDER BY total DESC) / sum(total) OVER () AS sales_share
FROM totals
WHERE total > 0
