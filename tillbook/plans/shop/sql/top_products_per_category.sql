WITH items AS (
    SELECT order_id, product_id, quantity,
           quantity * unit_price * (100 - coalesce(discount_pct, 0)) * 0.01 AS net
    FROM shop_order_items
), sold AS (
    SELECT category, product_id, product_name, round(sum(net), 2) AS revenue,
           count(DISTINCT customer_id) AS n_customers
    FROM items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE status = 'Delivered'
    GROUP BY ALL
)
SELECT * REPLACE (revenue::DOUBLE AS revenue),
       rank() OVER (PARTITION BY category ORDER BY sold.revenue DESC) AS rank
FROM sold
QUALIFY rank <= 3
