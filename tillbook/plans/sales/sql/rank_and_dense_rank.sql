WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
), totals AS (
    SELECT customer_id, round(sum(sales), 2) AS total FROM lines GROUP BY ALL
)
SELECT customer_id, total::DOUBLE AS total_sales,
       rank() OVER best_first AS rank, dense_rank() OVER best_first AS dense_rank
FROM totals
WINDOW best_first AS (ORDER BY total DESC NULLS LAST)
ORDER BY 3, 1 NULLS FIRST
LIMIT 15
