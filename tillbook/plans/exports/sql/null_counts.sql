WITH listings AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (line_no))) FROM listings_raw
), sales AS (
    SELECT count(*) - count(COLUMNS(*)) FROM sales_raw
)
SELECT 'listings_raw' AS table_name, *
FROM (UNPIVOT listings ON COLUMNS(*) INTO NAME column_name VALUE n_null)
UNION ALL
SELECT 'sales_raw', *
FROM (UNPIVOT sales ON COLUMNS(*) INTO NAME column_name VALUE n_null)
