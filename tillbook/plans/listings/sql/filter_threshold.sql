WITH filled AS (
    SELECT line_no, coalesce(COLUMNS(* EXCLUDE (line_no))::VARCHAR, 'Not Available')
    FROM listings_raw
), repaired AS (
    SELECT * REPLACE (coalesce(try_cast(regexp_extract(rating,
               '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE), 0) AS rating)
    FROM filled
)
SELECT DISTINCT * EXCLUDE (line_no) FROM repaired WHERE rating > 4
