SELECT line_no, nullif(COLUMNS('sku|title|description|final_price|rating'), ''),
       review_count, nullif(category, '') AS category
FROM listings_raw
