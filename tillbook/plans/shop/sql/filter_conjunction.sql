SELECT * REPLACE (unit_price::DOUBLE AS unit_price)
FROM shop_products
WHERE category = 'Electronics' AND unit_price > 2000
