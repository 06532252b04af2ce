WITH distinct_rows AS (
    SELECT DISTINCT * FROM sales_raw
)
SELECT region, sum(sales)::DOUBLE AS total_sales, sum(profit)::DOUBLE AS total_profit,
       sum(profit) / nullif(sum(sales), 0) AS margin
FROM distinct_rows
GROUP BY ALL
