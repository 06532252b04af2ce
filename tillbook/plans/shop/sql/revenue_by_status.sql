SELECT status, count(*) AS order_count, sum(total_amount)::DOUBLE AS revenue
FROM shop_orders
GROUP BY ALL
