WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}')
                   THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS day
    FROM lines
)
SELECT day AS order_date, coalesce(sum(sales), 0)::DOUBLE AS daily_sales,
       (sum(coalesce(sum(sales), 0)) OVER (ORDER BY day))::DOUBLE AS cumulative_sales
FROM dated
WHERE day IS NOT NULL
GROUP BY day
