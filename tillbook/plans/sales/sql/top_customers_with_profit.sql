WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
), customers AS (
    SELECT DISTINCT customer_id, customer_name, segment, city, state, region FROM sales_raw
), paired AS (
    SELECT customer_id, customer_name, segment,
           round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit
    FROM lines JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT customer_name, segment, sales::DOUBLE AS total_sales, profit::DOUBLE AS total_profit,
       rank() OVER (ORDER BY sales DESC NULLS LAST) AS rank
FROM paired
ORDER BY 5, 1 NULLS FIRST, 2 NULLS FIRST, 4 NULLS FIRST
LIMIT 3
