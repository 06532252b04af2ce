WITH counts AS (
    SELECT count(COLUMNS(* EXCLUDE (line_no))) FROM listings_raw
)
SELECT column_name, if(column_name = 'review_count', 'bigint', 'string') AS data_type, non_null,
       (SELECT count(*) FROM listings_raw) AS n_rows
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE non_null)
