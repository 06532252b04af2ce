SELECT 'customers.email' AS rule, email AS key_value, count(*) AS n_rows
FROM (SELECT email FROM shop_customers UNION ALL SELECT email FROM new_customers)
GROUP BY email
HAVING count(email) > 1
