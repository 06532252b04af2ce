WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
), customers AS (
    SELECT DISTINCT customer_id, customer_name, segment, city, state, region FROM sales_raw
), products AS (
    SELECT DISTINCT product_id, product_name, category, sub_category FROM sales_raw
)
SELECT 'customers' AS table_name, customer_id AS key_value, n_variants, count(*) AS n_lines,
       sum(sales)::DOUBLE AS true_sales, sum(sales * n_variants)::DOUBLE AS joined_sales
FROM lines JOIN (SELECT customer_id, count(*) AS n_variants FROM customers GROUP BY ALL)
USING (customer_id)
WHERE n_variants > 1
GROUP BY ALL
UNION ALL
SELECT 'products', product_id, n_variants, count(*),
       sum(sales)::DOUBLE, sum(sales * n_variants)::DOUBLE
FROM lines JOIN (SELECT product_id, count(*) AS n_variants FROM products GROUP BY ALL)
USING (product_id)
WHERE n_variants > 1
GROUP BY ALL
