SELECT * REPLACE (total_amount::DOUBLE AS total_amount)
FROM shop_orders
WHERE status = 'Delivered'
