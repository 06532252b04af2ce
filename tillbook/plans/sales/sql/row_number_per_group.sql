WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
)
SELECT customer_id, order_id, round(lines.sales, 2)::DOUBLE AS sales,
       row_number() OVER largest_first AS sales_rank_per_customer
FROM lines
WINDOW largest_first AS (
    PARTITION BY customer_id ORDER BY lines.sales DESC NULLS LAST, row_id, order_id NULLS FIRST
)
