SELECT * REPLACE (total_amount::DOUBLE AS total_amount),
       row_number() OVER (ORDER BY order_date, o.total_amount DESC, order_id) AS sort_position
FROM shop_orders o
