WITH distinct_rows AS (
    SELECT DISTINCT * FROM sales_raw
)
SELECT category, sum(sales)::DOUBLE AS total_sales, sum(profit)::DOUBLE AS total_profit,
       count(DISTINCT order_id) AS total_orders
FROM distinct_rows
GROUP BY ALL
