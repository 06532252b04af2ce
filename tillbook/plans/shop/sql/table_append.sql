WITH inserted AS (
    SELECT order_id, customer_id, coalesce(order_date, DATE '2024-09-01'),
           if(use_default, 'Pending', status), total_amount
    FROM new_orders
    SEMI JOIN shop_customers USING (customer_id)
    ANTI JOIN shop_orders USING (order_id)
    WHERE order_id IS NOT NULL AND (use_default OR status IS NOT NULL) AND total_amount >= 0
    QUALIFY insert_id = min(insert_id) OVER (PARTITION BY order_id)
)
SELECT * REPLACE (total_amount::DOUBLE AS total_amount)
FROM (FROM shop_orders UNION ALL FROM inserted)
