WITH distinct_rows AS (
    SELECT DISTINCT * FROM sales_raw
)
SELECT sub_category, avg(discount) AS avg_discount, sum(profit)::DOUBLE AS total_profit
FROM distinct_rows
GROUP BY ALL
