WITH ids (rule, key_value) AS (
    SELECT 'customers.customer_id', customer_id FROM shop_customers
    UNION ALL SELECT 'customers.customer_id', customer_id FROM new_customers
    UNION ALL SELECT 'products.product_id', product_id FROM shop_products
    UNION ALL SELECT 'products.product_id', product_id FROM new_products
    UNION ALL SELECT 'orders.order_id', order_id FROM shop_orders
    UNION ALL SELECT 'orders.order_id', order_id FROM new_orders
    UNION ALL SELECT 'order_items.item_id', item_id FROM shop_order_items
    UNION ALL SELECT 'order_items.item_id', item_id FROM new_order_items
)
SELECT rule, key_value, count(*) AS n_rows
FROM ids
GROUP BY rule, key_value
HAVING count(*) > 1 OR key_value IS NULL
