WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
)
SELECT * REPLACE (sales::DOUBLE AS sales, discount::DOUBLE AS discount, profit::DOUBLE AS profit)
FROM lines
