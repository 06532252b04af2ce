SELECT category FROM shop_products GROUP BY category
