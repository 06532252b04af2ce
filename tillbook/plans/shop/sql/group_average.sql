SELECT category, avg(unit_price) AS avg_price FROM shop_products GROUP BY ALL
