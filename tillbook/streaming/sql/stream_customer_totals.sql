WITH lines AS (
    SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
                    sales, quantity, discount, profit
    FROM sales_raw
)
SELECT customer_id, count(*) AS n_lines, round(sum(sales), 2)::DOUBLE AS total_sales,
       round(sum(profit), 2)::DOUBLE AS total_profit, round(max(sales), 2)::DOUBLE AS max_sale
FROM lines
GROUP BY ALL
