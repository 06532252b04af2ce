WITH customers AS (
    FROM shop_customers UNION ALL BY NAME FROM new_customers
), products AS (
    FROM shop_products UNION ALL BY NAME FROM new_products
), orders AS (
    FROM shop_orders UNION ALL BY NAME FROM new_orders
), order_items AS (
    FROM shop_order_items UNION ALL BY NAME FROM new_order_items
), orphans (rule, key_value) AS (
    SELECT 'orders.customer_id', customer_id FROM orders ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'order_items.order_id', order_id FROM order_items ANTI JOIN orders USING (order_id)
    UNION ALL
    SELECT 'order_items.product_id', product_id
    FROM order_items ANTI JOIN products USING (product_id)
)
SELECT rule, key_value, count(*) AS n_rows FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
