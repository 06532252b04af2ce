SELECT 'listings_raw' AS table_name, count(*) AS n_rows, 7::BIGINT AS n_columns FROM listings_raw
UNION ALL
SELECT 'sales_raw', count(*), 19 FROM sales_raw
