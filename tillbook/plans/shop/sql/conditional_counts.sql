SELECT sum((status = 'Delivered')::INT)::BIGINT AS delivered,
       sum((status <> 'Delivered')::INT)::BIGINT AS not_delivered
FROM shop_orders
