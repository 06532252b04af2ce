WITH items AS (
    SELECT order_id, product_id, quantity,
           quantity * unit_price * (100 - coalesce(discount_pct, 0)) * 0.01 AS net
    FROM shop_order_items
), compared AS (
    SELECT order_id, total_amount AS stored, count(quantity) AS n_items,
           coalesce(round(sum(net), 2), 0) AS summed
    FROM shop_orders LEFT JOIN items USING (order_id)
    GROUP BY ALL
)
SELECT order_id, n_items, stored::DOUBLE AS total_amount, summed::DOUBLE AS items_total,
       (stored - summed)::DOUBLE AS difference
FROM compared
WHERE stored <> summed
