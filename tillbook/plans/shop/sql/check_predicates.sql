WITH products AS (
    FROM shop_products UNION ALL BY NAME FROM new_products
), orders AS (
    FROM shop_orders UNION ALL BY NAME FROM new_orders
), order_items AS (
    FROM shop_order_items UNION ALL BY NAME FROM new_order_items
), faults (rule, key_value) AS (
    SELECT 'products.unit_price', product_id FROM products WHERE unit_price <= 0
    UNION ALL
    SELECT 'products.stock_qty', product_id FROM products
    WHERE stock_qty < 0 AND use_default IS NOT TRUE
    UNION ALL
    SELECT 'orders.total_amount', order_id FROM orders WHERE total_amount < 0
    UNION ALL
    SELECT 'order_items.quantity', item_id FROM order_items WHERE quantity <= 0
    UNION ALL
    SELECT 'order_items.unit_price', item_id FROM order_items WHERE unit_price <= 0
    UNION ALL
    SELECT 'order_items.discount_pct', item_id FROM order_items
    WHERE (discount_pct < 0 OR discount_pct > 100) AND use_default IS NOT TRUE
)
SELECT rule, key_value, count(*) AS n_rows FROM faults GROUP BY ALL
