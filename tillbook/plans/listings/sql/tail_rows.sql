SELECT * FROM listings_raw ORDER BY line_no DESC LIMIT 5
