WITH customers AS (
    SELECT DISTINCT customer_id, customer_name, segment, city, state, region FROM sales_raw
), products AS (
    SELECT DISTINCT product_id, product_name, category, sub_category FROM sales_raw
), lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
)
SELECT 'customers' AS table_name, count(*) AS n_rows FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM lines
