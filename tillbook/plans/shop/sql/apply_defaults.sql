SELECT 'customers' AS table_name, insert_id, if(use_default, false, is_premium) AS is_premium
FROM new_customers
UNION ALL BY NAME
SELECT 'products' AS table_name, insert_id, if(use_default, 0, stock_qty) AS stock_qty
FROM new_products
UNION ALL BY NAME
SELECT 'orders' AS table_name, insert_id, if(use_default, 'Pending', status) AS status
FROM new_orders
UNION ALL BY NAME
SELECT 'order_items' AS table_name, insert_id,
       if(use_default, 0, discount_pct)::DOUBLE AS discount_pct
FROM new_order_items
