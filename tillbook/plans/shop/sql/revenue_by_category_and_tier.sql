WITH items AS (
    SELECT order_id, product_id, quantity,
           quantity * unit_price * (100 - coalesce(discount_pct, 0)) * 0.01 AS net
    FROM shop_order_items
)
SELECT date_trunc('month', order_date)::DATE AS order_month, category,
       CASE WHEN unit_price < 1000 THEN 'Budget'
            WHEN unit_price <= 3000 THEN 'Mid-Range'
            ELSE 'Premium' END AS price_tier,
       count(DISTINCT order_id) AS n_orders, sum(quantity)::BIGINT AS units,
       round(sum(net), 2)::DOUBLE AS revenue
FROM items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
WHERE status <> 'Cancelled'
GROUP BY ALL
