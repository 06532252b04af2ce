SELECT order_id, product_name, quantity,
       item.unit_price::DOUBLE AS unit_price, discount_pct::DOUBLE AS discount_pct
FROM shop_order_items item
JOIN shop_orders USING (order_id)
JOIN shop_products USING (product_id)
