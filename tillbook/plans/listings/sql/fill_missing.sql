SELECT line_no, coalesce(COLUMNS(* EXCLUDE (line_no))::VARCHAR, 'Not Available')
FROM listings_raw
