WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
), totals AS (
    SELECT customer_id, round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit,
           count(DISTINCT order_id) AS total_orders
    FROM lines
    GROUP BY ALL
), first_rows AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_name, segment, region
    FROM sales_raw
    ORDER BY region NULLS LAST, state NULLS LAST, city NULLS LAST,
             customer_name NULLS LAST, segment NULLS LAST
)
SELECT customer_id, customer_name, segment, region,
       sales::DOUBLE AS total_sales, profit::DOUBLE AS total_profit, total_orders,
       rank() OVER best_first AS rank, dense_rank() OVER best_first AS dense_rank,
       coalesce(sales * count(sales) OVER () > sum(sales) OVER (), false) AS above_average
FROM totals JOIN first_rows USING (customer_id)
WINDOW best_first AS (ORDER BY sales DESC NULLS LAST)
