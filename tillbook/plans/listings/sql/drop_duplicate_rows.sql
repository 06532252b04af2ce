SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM listings_raw GROUP BY ALL
