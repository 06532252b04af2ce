SELECT customer_id, first_name, last_name, order_id, order_date
FROM shop_customers FULL JOIN shop_orders USING (customer_id)
