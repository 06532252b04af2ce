SELECT * FROM listings_raw ORDER BY line_no LIMIT 5
