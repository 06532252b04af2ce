SELECT DISTINCT customer_id, customer_name, segment, city, state, region FROM sales_raw
