WITH findings (batch_id, fault) AS (
    SELECT batch_id, 'none' FROM new_orders
    UNION ALL
    SELECT batch_id, 'none' FROM new_order_items
    UNION ALL
    SELECT batch_id, 'null' FROM new_orders
    WHERE order_id IS NULL OR customer_id IS NULL OR total_amount IS NULL
       OR (status IS NULL AND NOT use_default)
    UNION ALL
    SELECT batch_id, 'null' FROM new_order_items
    WHERE item_id IS NULL OR order_id IS NULL OR product_id IS NULL
       OR quantity IS NULL OR unit_price IS NULL
    UNION ALL
    SELECT batch_id, 'value' FROM new_orders WHERE total_amount < 0
    UNION ALL
    SELECT batch_id, 'value' FROM new_order_items
    WHERE quantity <= 0 OR unit_price <= 0
       OR (NOT use_default AND (discount_pct < 0 OR discount_pct > 100))
    UNION ALL
    SELECT batch_id, 'key' FROM new_orders GROUP BY batch_id, order_id
    HAVING count(order_id) > 1 OR order_id IN (SELECT order_id FROM shop_orders)
    UNION ALL
    SELECT batch_id, 'key' FROM new_order_items GROUP BY batch_id, item_id
    HAVING count(item_id) > 1 OR item_id IN (SELECT item_id FROM shop_order_items)
    UNION ALL
    SELECT batch_id, 'orphan' FROM new_orders ANTI JOIN shop_customers USING (customer_id)
    WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT batch_id, 'orphan' FROM new_order_items ANTI JOIN shop_products USING (product_id)
    WHERE product_id IS NOT NULL
    UNION ALL
    SELECT batch_id, 'orphan' FROM new_order_items ANTI JOIN new_orders USING (batch_id, order_id)
    WHERE order_id IS NOT NULL
    UNION ALL
    SELECT batch_id, 'stock' FROM new_order_items JOIN shop_products USING (product_id)
    GROUP BY batch_id, product_id, stock_qty
    HAVING sum(quantity) > stock_qty
)
SELECT batch_id,
       bool_or(fault = 'null') AS has_null, bool_or(fault = 'value') AS bad_value,
       bool_or(fault = 'key') AS key_clash, bool_or(fault = 'orphan') AS orphan,
       bool_or(fault = 'stock') AS oversold, bool_and(fault = 'none') AS accepted
FROM findings
GROUP BY batch_id
