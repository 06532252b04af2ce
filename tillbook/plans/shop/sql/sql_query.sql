WITH big_spenders AS (
    SELECT customer_id, sum(total_amount) AS spend
    FROM shop_orders
    WHERE status = 'Delivered'
    GROUP BY customer_id
    QUALIFY spend * count(*) OVER () > sum(spend) OVER ()
)
SELECT state, count(*) AS n_customers, sum(spend)::DOUBLE AS revenue
FROM big_spenders JOIN shop_customers USING (customer_id)
GROUP BY state
