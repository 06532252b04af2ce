SELECT * REPLACE (total_amount::DOUBLE AS total_amount)
FROM shop_orders
WHERE year(order_date) = 2024 AND month(order_date) = 8
