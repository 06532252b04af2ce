SELECT shop_customers.*, order_id, order_date
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
