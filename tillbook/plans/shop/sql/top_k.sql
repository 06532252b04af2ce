SELECT * REPLACE (total_amount::DOUBLE AS total_amount)
FROM shop_orders
ORDER BY shop_orders.total_amount DESC, order_id
LIMIT 10
