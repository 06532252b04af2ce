SELECT category, max(unit_price)::DOUBLE AS most_expensive, min(unit_price)::DOUBLE AS cheapest
FROM shop_products
GROUP BY ALL
