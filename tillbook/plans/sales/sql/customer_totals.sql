WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
)
SELECT customer_id, sum(sales)::DOUBLE AS total_sales FROM lines GROUP BY ALL
