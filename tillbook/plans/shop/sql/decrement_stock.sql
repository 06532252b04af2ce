WITH demand AS (
    SELECT product_id, stock_qty AS stock,
           coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units
    FROM shop_products LEFT JOIN new_order_items USING (product_id)
    GROUP BY ALL
)
SELECT product_id, units AS units_ordered, stock - units AS stock_qty, units > stock AS oversold
FROM demand
