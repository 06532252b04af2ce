WITH filled AS (
    SELECT line_no, coalesce(COLUMNS(* EXCLUDE (line_no))::VARCHAR, 'Not Available')
    FROM listings_raw
), repaired AS (
    SELECT * REPLACE (coalesce(try_cast(regexp_extract(rating,
               '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE), 0) AS rating)
    FROM filled
), listings AS (
    SELECT DISTINCT * EXCLUDE (line_no) FROM repaired
), as_sent AS (
    SELECT DISTINCT * EXCLUDE (line_no) FROM listings_raw
)
SELECT count(*) - (SELECT count(*) FROM as_sent) AS n_raw_duplicates,
       count(*) - (SELECT count(*) FROM listings) AS n_duplicates
FROM listings_raw
