SELECT insert_id, order_id, coalesce(sent.order_date, DATE '2024-09-01') AS order_date,
       sent.order_date IS NULL AS stamped
FROM new_orders sent
