WITH faults (rule, key_value) AS (
    SELECT 'customers.customer_id', customer_id FROM new_customers WHERE customer_id IS NULL
    UNION ALL
    SELECT 'customers.first_name', customer_id FROM new_customers WHERE first_name IS NULL
    UNION ALL
    SELECT 'customers.last_name', customer_id FROM new_customers WHERE last_name IS NULL
    UNION ALL
    SELECT 'customers.email', customer_id FROM new_customers WHERE email IS NULL
    UNION ALL
    SELECT 'customers.city', customer_id FROM new_customers WHERE city IS NULL
    UNION ALL
    SELECT 'customers.state', customer_id FROM new_customers WHERE state IS NULL
    UNION ALL
    SELECT 'customers.join_date', customer_id FROM new_customers WHERE join_date IS NULL
    UNION ALL
    SELECT 'products.product_id', product_id FROM new_products WHERE product_id IS NULL
    UNION ALL
    SELECT 'products.product_name', product_id FROM new_products WHERE product_name IS NULL
    UNION ALL
    SELECT 'products.category', product_id FROM new_products WHERE category IS NULL
    UNION ALL
    SELECT 'products.brand', product_id FROM new_products WHERE brand IS NULL
    UNION ALL
    SELECT 'products.unit_price', product_id FROM new_products WHERE unit_price IS NULL
    UNION ALL
    SELECT 'products.stock_qty', product_id FROM new_products WHERE stock_qty IS NULL
        AND NOT use_default
    UNION ALL
    SELECT 'orders.order_id', order_id FROM new_orders WHERE order_id IS NULL
    UNION ALL
    SELECT 'orders.customer_id', order_id FROM new_orders WHERE customer_id IS NULL
    UNION ALL
    SELECT 'orders.status', order_id FROM new_orders WHERE status IS NULL
        AND NOT use_default
    UNION ALL
    SELECT 'orders.total_amount', order_id FROM new_orders WHERE total_amount IS NULL
    UNION ALL
    SELECT 'order_items.item_id', item_id FROM new_order_items WHERE item_id IS NULL
    UNION ALL
    SELECT 'order_items.order_id', item_id FROM new_order_items WHERE order_id IS NULL
    UNION ALL
    SELECT 'order_items.product_id', item_id FROM new_order_items WHERE product_id IS NULL
    UNION ALL
    SELECT 'order_items.quantity', item_id FROM new_order_items WHERE quantity IS NULL
    UNION ALL
    SELECT 'order_items.unit_price', item_id FROM new_order_items WHERE unit_price IS NULL
)
SELECT rule, key_value, count(*) AS n_rows FROM faults GROUP BY ALL
