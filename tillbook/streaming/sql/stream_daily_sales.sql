WITH distinct_rows AS (
    SELECT DISTINCT * FROM sales_raw
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}')
                   THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS day
    FROM distinct_rows
)
SELECT day AS order_date, region, count(*) AS n_lines,
       coalesce(sum(sales), 0)::DOUBLE AS daily_sales,
       coalesce(sum(profit), 0)::DOUBLE AS daily_profit
FROM dated
WHERE day IS NOT NULL
GROUP BY day, region
