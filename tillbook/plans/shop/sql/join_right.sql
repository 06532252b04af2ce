SELECT order_id, order_date, customer_id, first_name, last_name
FROM shop_customers RIGHT JOIN shop_orders USING (customer_id)
