WITH distinct_rows AS (
    SELECT DISTINCT * FROM sales_raw
), above AS (
    FROM distinct_rows QUALIFY sales * count(sales) OVER () > sum(sales) OVER ()
)
SELECT category, count(*) AS n_lines, sum(sales)::DOUBLE AS total_sales FROM above GROUP BY ALL
